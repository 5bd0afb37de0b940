"""Restartable Structured Streaming jobs that keep tables up to date."""
