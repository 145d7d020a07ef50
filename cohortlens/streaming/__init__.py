"""Structured Streaming jobs: running rates, score ingestion, delivery-driven ingest and preparation."""
