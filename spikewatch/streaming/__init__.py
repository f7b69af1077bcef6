"""Structured Streaming jobs over live broker records, and their sinks."""

from spikewatch.streaming.runner import jdbc_merge_by_key, merge_by_key, run_available, start

__all__ = ["jdbc_merge_by_key", "merge_by_key", "run_available", "start"]
