"""Structured Streaming ingestion of arriving track files."""
