"""Structured Streaming jobs: continuous ingest of landed export rows and
continuously maintained material totals and snapshot comparison counts."""
