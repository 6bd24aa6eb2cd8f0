"""Structured Streaming loads: keep targets and reports current as rows arrive."""

from ferry.streaming.sync import stream_copy, stream_progress

__all__ = ["stream_copy", "stream_progress"]
