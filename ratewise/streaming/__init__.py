"""Structured Streaming jobs over arriving input files."""
