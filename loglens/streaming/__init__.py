"""Structured Streaming jobs: durable sinks, dataset capture and message dedup."""

from loglens.streaming.capture import capture_paths, export_capture, start_capture
from loglens.streaming.dedup import dedup_messages
from loglens.streaming.runner import (
    read_latest,
    read_result,
    run_for,
    start_append_to_table,
    start_complete_to_table,
)
from loglens.streaming.settled import run_settled

__all__ = [
    "capture_paths",
    "dedup_messages",
    "export_capture",
    "read_latest",
    "read_result",
    "run_for",
    "run_settled",
    "start_append_to_table",
    "start_capture",
    "start_complete_to_table",
]
