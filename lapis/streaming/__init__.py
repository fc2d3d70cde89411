"""Structured Streaming versions of the catalog loads and running analyses."""
