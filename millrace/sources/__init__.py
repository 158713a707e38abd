"""Readers and writers for tables, date ranges, raw files, delimited text and images."""
