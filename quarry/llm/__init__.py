"""Operators that turn a text corpus into clean, de-duplicated, packed training data."""
