"""Structured Streaming versions of the per-member activity and claim features."""
