"""Incremental jobs over landed feeds with Structured Streaming."""
