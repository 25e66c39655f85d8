"""Readers and writers: lake tables, landing prefixes, CSV lookups and SAS7BDAT files."""
