"""Complaint analytics on Spark.

The package turns the raw landings of a telecom complaint service (customer
exports, agent roster snapshots, call-centre logs, social-media posts and
web-form rows) into typed curated tables, a customer and agent dimension, one
complaint fact table and daily and per-agent metrics, with data-quality checks
gating each layer.

Layout:

* ``functions``  column expressions (title case, lenient and strict parsing,
  hour boundaries, epoch handling, path helpers);
* ``operators``  reusable table operators (newest row per key, checks,
  size-checked broadcast joins, top-k, sampling, connected components);
* ``sources``    readers and writers for landed files, CSV, JSON, JDBC,
  manifests, the load ledger and the raw layer;
* ``plans``      the curated and gold models, reports and the daily refresh;
* ``streaming``  Structured Streaming versions of the load and aggregate jobs.

Every transform is a pure function from DataFrames to a DataFrame; only the
job functions in :mod:`quibble.jobs` read tables and run actions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
