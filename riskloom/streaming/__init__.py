"""Structured Streaming jobs that keep features, loan statuses and decisions up to date."""
