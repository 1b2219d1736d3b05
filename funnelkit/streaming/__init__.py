"""Incremental upkeep of the session table, orders and daily funnel from export
batches or a Structured Streaming source."""
