"""Structured Streaming jobs for continuous ingestion and monitoring."""
