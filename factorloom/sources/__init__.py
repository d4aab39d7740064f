"""Readers and writers for tables, text formats, models and job outputs."""
