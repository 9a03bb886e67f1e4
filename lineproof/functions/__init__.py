"""Column-level functions: phones, names, company keys, phonetic keys."""
