"""Incremental and Structured Streaming loads over export files as they land."""
