"""Structured Streaming jobs: exactly-once file loading, dedupe by first landing,
and the continuously maintained daily aggregate."""
