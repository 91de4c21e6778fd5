"""Readers, parsers and writers for tables, CSV and JSON."""
