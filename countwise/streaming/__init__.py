"""Structured Streaming versions of the counters (``counters`` holds the
aggregations and the idempotent sink, ``jobs`` the runnable jobs)."""
