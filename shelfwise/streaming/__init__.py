"""Structured Streaming jobs over the order-item source and its change feed."""
