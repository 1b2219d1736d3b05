"""Readers and writers: the raw web-analytics export, lookups and summary CSVs."""
