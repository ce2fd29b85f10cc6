"""Structured Streaming jobs: flow assembly, live scoring and verdict-log views."""
