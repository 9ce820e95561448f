"""Reusable DataFrame shapes: lookup labelling, ranking, cube, pivot, percentiles, checkpoints."""
