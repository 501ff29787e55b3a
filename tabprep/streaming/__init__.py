"""Structured Streaming versions of the ingest and scoring jobs, restart-safe
through checkpoints and batch-id-named outputs."""
