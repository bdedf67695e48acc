"""Structured Streaming jobs: incremental ingestion of landed payload files."""
