"""Structured Streaming versions of the counting and indexing jobs."""
