"""Replaying history log lines onto the broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.config import fresh_path
from spikewatch.sources import tables
from spikewatch.sources.logs import publish, to_messages


def publish_log_messages(spark: SparkSession, folder: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Publish every history line as a keyed message; return what was published.

    With ``fmt="kafka"`` and the broker options the lines go to the topic.
    By default they are written as a message table under a new folder of
    the shared storage, with the same (key, value) layout, and read back.
    """
    messages = to_messages(spark.read.parquet(tables.table_path(folder, "log_lines")))
    if fmt == "kafka":
        publish(messages, "kafka", **options)
        return messages.select("key", "value")
    path = fresh_path(spark, "published")
    publish(messages, fmt, path=path, **options)
    return spark.read.format(fmt).load(path).select("key", "value")


PUBLISH_LOG_MESSAGES_SQL = """
SELECT CASE WHEN strpos(value, ',') > 0 THEN substring(value, 1, strpos(value, ',') - 1) ELSE value END AS key, value
FROM log_lines"""
