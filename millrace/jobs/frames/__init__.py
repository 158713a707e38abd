"""Common DataFrame operations on large tables."""
