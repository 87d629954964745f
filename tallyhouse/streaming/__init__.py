"""Structured Streaming pipelines that update warehouse tables as files arrive."""
