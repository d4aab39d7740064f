"""Structured Streaming versions of the operators that accumulate state as rows arrive."""
