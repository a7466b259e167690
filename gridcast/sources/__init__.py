"""Readers and writers for the raw tables, stored documents and output files."""
