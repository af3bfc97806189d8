"""Cleaning, data quality audits and lookups for raw order records."""
