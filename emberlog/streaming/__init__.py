"""Structured Streaming jobs: ingest, quarantine, per-batch and trailing alerts, fan-out, daily run."""
