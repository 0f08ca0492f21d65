"""End-to-end pipelines that combine operators and persist their results."""
