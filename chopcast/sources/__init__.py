"""Readers and writers for file directories, tables and the documents exchanged between jobs."""
