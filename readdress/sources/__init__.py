"""Readers and writers for tables, delimited files, relational databases and run storage."""
