"""Structured Streaming versions of the cleaning, traffic, dedup and session jobs."""
