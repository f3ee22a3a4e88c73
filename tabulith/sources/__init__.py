"""Readers and writers for input tables, files, databases and the output table store."""
