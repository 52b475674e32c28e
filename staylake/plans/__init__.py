"""Multi-step pipelines that keep a warehouse up to date. Each is safe to interrupt and rerun."""
