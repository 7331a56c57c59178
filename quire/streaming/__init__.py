"""Structured Streaming sinks and the long-running monitoring and ingest jobs."""
