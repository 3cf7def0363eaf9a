"""Structured Streaming jobs over arriving delivery and scan files."""
