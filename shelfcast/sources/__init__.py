"""Readers and writers for input tables, delivered files, stage tables and forecast files."""
