"""Structured Streaming jobs. Every job can be restarted without losing or duplicating rows."""
