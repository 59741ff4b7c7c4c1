"""Structured Streaming versions of the loaders, sessionizers and dispatch."""
