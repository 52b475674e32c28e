"""Data quality checks, the suite that evaluates them, and diagnostics for investigating failures."""
