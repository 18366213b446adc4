"""Readers, text-line parsers, the archive reader and written-table helpers."""
