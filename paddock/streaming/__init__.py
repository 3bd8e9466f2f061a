"""Structured Streaming jobs over an arriving race-results feed."""
