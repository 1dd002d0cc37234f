"""Readers and writers for tables, snapshot files and CSV exports."""
