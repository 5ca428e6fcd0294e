"""Readers and writers: input tables, delimited files, stored tables and the catalog."""
