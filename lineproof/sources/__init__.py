"""Readers and writers: uploaded files, stored tables, exports."""
