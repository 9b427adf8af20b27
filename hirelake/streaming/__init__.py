"""Structured Streaming jobs over the like and view event logs and landed feeds."""
