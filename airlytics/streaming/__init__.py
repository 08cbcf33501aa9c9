"""Structured Streaming jobs: landing, alerting and keeping the clean snapshot current."""
