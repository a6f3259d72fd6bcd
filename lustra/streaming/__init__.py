"""Structured Streaming jobs: bronze ingest, quarantine split, customer
upserts and daily revenue kept current under late and re-sent events."""
