"""Structured Streaming jobs: request landing, price loading, running reports."""
