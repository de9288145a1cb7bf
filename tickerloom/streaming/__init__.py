"""Structured Streaming versions of the jobs, with checkpoint recovery."""
