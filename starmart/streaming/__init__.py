"""Restartable Structured Streaming queries for warehouse loads and running aggregates."""
