"""Structured Streaming jobs: message ingestion into the event store and the sketch table."""
