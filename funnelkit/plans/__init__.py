"""End-to-end analyses: from the export tables to each result table."""
