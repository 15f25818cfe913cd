"""Structured Streaming jobs over scan messages and landed scan files."""
