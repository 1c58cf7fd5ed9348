"""Structured Streaming jobs: topic ingest into the comments table and live report counts."""
