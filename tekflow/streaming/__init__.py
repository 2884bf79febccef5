"""Structured Streaming jobs: continuous ingest, token redemption and publication."""
