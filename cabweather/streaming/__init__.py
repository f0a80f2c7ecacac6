"""Structured Streaming loads of weather documents and trip records."""
