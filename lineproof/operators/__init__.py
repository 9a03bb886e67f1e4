"""DataFrame operators of the verification job."""
