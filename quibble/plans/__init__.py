"""The models and jobs: curated and gold layers, checks, reports, audits,
incremental stores, the gated daily refresh and reference SQL statements."""
