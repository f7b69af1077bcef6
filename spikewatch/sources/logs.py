"""Reading and publishing access logs: text files, tables and broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spikewatch.functions.fields import first_field

# Schema of a broker record, as the Kafka source delivers it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

LINES_SCHEMA = StructType([StructField("value", StringType()), StructField("file_name", StringType())])


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Log files (a path or glob of ``.csv`` text files) as plain text lines.

    Columns: ``value`` (the line) and ``file_name`` (the file it came from,
    taken from the scan's file metadata).
    """
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Log lines stored as a table with ``value`` and ``file_name`` columns."""
    return spark.read.parquet(path).select("value", "file_name")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker records stored as a table (the Kafka source schema)."""
    return spark.read.parquet(path).select(*MESSAGE_SCHEMA.fieldNames())


def stream_path(path: str) -> str:
    """A path that a file stream source accepts for a single file.

    The file source treats a plain path as a directory; a glob that matches
    exactly the same name is read as a set of files instead, and it still
    matches a directory of the same name.
    """
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[{"):
        return stripped
    return f"{stripped[:-1]}[{stripped[-1]}]"


def stream_messages(spark: SparkSession, fmt: str = "kafka", **options: str) -> DataFrame:
    """Broker records as an unbounded stream.

    ``fmt="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers``,
    ``subscribe`` and optionally ``startingOffsets``, default latest).
    ``fmt="parquet"`` (with ``path``) replays stored records with the same
    schema; new files in the folder are picked up as they arrive.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
        if "path" in options:
            options = {**options, "path": stream_path(options["path"])}
    return reader.options(**options).load()


def stream_logs(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log text files arriving in a folder, as a stream of lines (``value``)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def to_messages(lines: DataFrame, position: str = "_metadata.row_index") -> DataFrame:
    """One keyed message per line: key is field 0, value the unchanged line.

    Header and empty lines are sent too.  The line's place is kept so that a
    publisher can preserve the file order within each key: the path of the
    stored file and ``position`` in it (for text files
    ``_metadata.file_block_start``, as their rows have no number).
    """
    return lines.select(
        first_field("value").alias("key"),
        "value",
        "file_name",
        F.struct("_metadata.file_path", position).alias("_place"),
        F.monotonically_increasing_id().alias("_row"),
    )


def publish(messages: DataFrame, fmt: str = "kafka", **options: str) -> None:
    """Write keyed messages to a topic (or any writable format).

    Messages are grouped by (file, key) and sorted by their position in the
    file, so each writer task sends a file's lines for one key in order,
    while different keys and files are spread over all tasks.
    """
    ordered = (
        messages.repartition("file_name", "key")
        .sortWithinPartitions("file_name", "key", "_place", "_row")
        .select(F.col("key").cast("string"), F.col("value").cast("string"))
    )
    writer = ordered.write.format(fmt).options(**options)
    if fmt != "kafka":
        writer = writer.mode("errorifexists")
    writer.save()
