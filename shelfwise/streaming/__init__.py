"""Structured Streaming jobs over landed sales feed files."""
