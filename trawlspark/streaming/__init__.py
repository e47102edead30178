"""Structured Streaming jobs that keep survey reports current as records arrive."""
