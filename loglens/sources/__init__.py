"""Where log data comes from: tables, log folders, topics and staged datasets."""

from loglens.sources.logs import (
    LOG_LINE_SCHEMA,
    is_scanned_log_file,
    read_log_directory,
    read_log_files,
    scan_log_directory,
    stream_log_directory,
)
from loglens.sources.messages import (
    MESSAGE_SCHEMA,
    read_kafka,
    read_kafka_stream,
    stream_message_files,
)
from loglens.sources.staged import (
    DATASET_SCHEMA,
    read_dataset_csv,
    read_staged_batches,
)
from loglens.sources.tables import read_table, stream_table

__all__ = [
    "DATASET_SCHEMA",
    "LOG_LINE_SCHEMA",
    "MESSAGE_SCHEMA",
    "is_scanned_log_file",
    "read_dataset_csv",
    "read_kafka",
    "read_kafka_stream",
    "read_log_directory",
    "read_log_files",
    "read_staged_batches",
    "read_table",
    "stream_log_directory",
    "stream_message_files",
    "stream_table",
]
