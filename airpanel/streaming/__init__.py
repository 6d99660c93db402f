"""Structured Streaming jobs over the raw device feed."""
