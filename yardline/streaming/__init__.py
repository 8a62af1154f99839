"""Incremental landing of feed files with Structured Streaming."""

from yardline.streaming.landing import land_incrementally

__all__ = ["land_incrementally"]
