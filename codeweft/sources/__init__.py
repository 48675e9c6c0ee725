"""Readers for tables, directory trees, delimited files and XML releases."""
