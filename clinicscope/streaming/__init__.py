"""Structured Streaming jobs over arriving sales and journal lines."""
