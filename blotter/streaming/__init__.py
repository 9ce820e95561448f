"""Structured Streaming jobs over landing folders, with checkpoints and idempotent batch writes."""
