"""Readers of the raw and curated tables, and the lake's writers."""
