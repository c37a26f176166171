"""Data quality checks, quality gates and audits of the sales tables."""
