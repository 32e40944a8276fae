"""Structured Streaming jobs that update tables as ratings, uploads and requests arrive."""
