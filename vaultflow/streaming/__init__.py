"""Structured Streaming jobs that keep the model tables current."""
