"""Structured Streaming jobs: file-stream bronze, stateful ingest dedup, windowed counts, incremental history."""
