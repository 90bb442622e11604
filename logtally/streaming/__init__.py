"""Streaming jobs and an exact batch replay of their watermark semantics."""
