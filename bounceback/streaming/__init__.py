"""Structured Streaming jobs that keep warehouse tables current as claims arrive."""
