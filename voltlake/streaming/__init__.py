"""Structured Streaming versions of the marts that must stay current."""
