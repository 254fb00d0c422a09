"""Structured Streaming jobs: incremental ingest, graph upkeep and daily tallies."""
