"""Multi-step pipelines that keep a warehouse up to date."""
