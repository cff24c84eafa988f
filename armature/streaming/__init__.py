"""Structured Streaming ingestion and live experiment aggregates."""
