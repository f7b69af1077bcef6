"""Sources and sinks: log files, broker topics, Parquet tables and JDBC."""

from spikewatch.sources.logs import (
    MESSAGE_SCHEMA,
    publish,
    read_log_table,
    read_logs,
    read_messages,
    stream_logs,
    stream_messages,
    to_messages,
)
from spikewatch.sources.store import read_baseline, read_table, write_baseline, write_table

__all__ = [
    "MESSAGE_SCHEMA",
    "publish",
    "read_baseline",
    "read_log_table",
    "read_logs",
    "read_messages",
    "read_table",
    "stream_logs",
    "stream_messages",
    "to_messages",
    "write_baseline",
    "write_table",
]
