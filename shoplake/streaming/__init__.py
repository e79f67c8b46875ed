"""Structured Streaming monitors over the shop activity topic."""
