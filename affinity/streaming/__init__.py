"""Structured Streaming jobs that update a table incrementally and resume after a restart without double counting."""
