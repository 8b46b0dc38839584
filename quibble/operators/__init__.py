"""Reusable table operators: newest row per key, data-quality checks,
size-checked broadcast joins, global positions, bounded-error summaries,
reproducible sampling and connected components."""
