"""Ingest source files into typed tables and export tables to files."""
