"""Continuous ingestion and aggregation of deliveries with Structured Streaming."""
