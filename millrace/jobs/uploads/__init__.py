"""Uploaded files: listings, imports and type checks."""
