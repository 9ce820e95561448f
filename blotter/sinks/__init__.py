"""Outputs: named CSV exports, bucketed keyed tables with upserts, versioned snapshots."""
