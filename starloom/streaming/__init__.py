"""Structured Streaming builds of the sales fact and its daily totals."""
