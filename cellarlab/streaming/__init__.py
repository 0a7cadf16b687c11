"""Structured Streaming jobs over the lab export and scoring-service logs."""
