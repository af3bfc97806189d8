"""Readers and writers for input tables, CSV exports and the table storage directory."""
