"""Structured Streaming: topic ingest, continuous layer loads, monitoring and publishing."""
