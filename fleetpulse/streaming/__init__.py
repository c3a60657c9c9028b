"""Structured Streaming jobs for the live operators."""
