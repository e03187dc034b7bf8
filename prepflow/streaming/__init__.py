"""Streaming ingestion and running counts over arriving feed lines."""

from prepflow.streaming.feed_stream import (
    line_stream,
    new_lines,
    read_difficulty_counts,
    read_hourly_line_counts,
    read_ingested,
    start_dedup,
    start_difficulty_counts,
    start_hourly_line_counts,
    start_ingest,
)

__all__ = [
    "line_stream",
    "new_lines",
    "read_difficulty_counts",
    "read_hourly_line_counts",
    "read_ingested",
    "start_dedup",
    "start_difficulty_counts",
    "start_hourly_line_counts",
    "start_ingest",
]
