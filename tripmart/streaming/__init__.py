"""Streaming ingestion, continuously maintained counts, change-feed tasks and incremental loads."""
