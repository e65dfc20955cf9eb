"""Structured Streaming versions of the jobs, safe to stop and restart at any time."""
