"""Structured Streaming jobs that keep workspace tables current."""
