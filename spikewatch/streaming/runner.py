"""Starting streaming queries and the sinks they write to."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spikewatch.sources.store import read_if_exists

BatchSink = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    sink: str | BatchSink,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query; a checkpoint location is always required.

    ``sink`` is either a folder (an exactly-once Parquet file sink) or a
    ``foreachBatch`` function.  ``trigger`` is passed to
    ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "1 second"}``
    for a live job or ``{"availableNow": True}`` to process what is
    available and stop.  In append mode a windowed aggregate is emitted
    once, when the watermark passes the window end; later rows for it are
    dropped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", sink)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    return writer.start()


def run_available(stream: DataFrame, sink: str | BatchSink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in as few micro-batches as the source allows, and stop."""
    query = start(stream, sink, checkpoint, trigger={"availableNow": True}, output_mode=output_mode)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def time_range(batch: DataFrame, time_col: str) -> tuple[int | None, int | None]:
    """First and last time of a batch in microseconds, which don't depend on any time zone."""
    return tuple(batch.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first())


def within(time_col: str, low: int, high: int) -> Column:
    """Rows of a table partitioned by ``day`` whose time is between two times in microseconds.

    Spark turns the bounds into days itself, so they are those the table
    was written with.
    """
    first, last = F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))
    return F.col("day").between(F.to_date(first), F.to_date(last)) & F.col(time_col).between(first, last)


def merge_by_key(table: str, keys: Sequence[str], time_col: str | None = None) -> BatchSink:
    """A ``foreachBatch`` sink that appends only rows whose key is not yet stored.

    ``foreachBatch`` delivers a micro-batch at least once: after a failure
    the same batch is replayed.  Within one batch the key must be unique, as
    it is for the output of a windowed aggregation.  Each batch is
    anti-joined against the keys already in the table before it is
    appended, so a replayed or retried batch adds no rows and changes none.

    With ``time_col`` (a timestamp that is part of the key) the table is
    partitioned by its UTC day and a batch only looks up the stored keys of
    its own time range, so the lookup does not grow with the table's age.
    The batch is kept in memory while it is looked at twice.
    """
    key_list = list(keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            stored = read_if_exists(spark, table)
            new = batch
            if time_col is not None:
                low, high = time_range(batch, time_col)
                if low is None:
                    return
                new = new.withColumn("day", F.to_date(time_col))
                if stored is not None:
                    stored = stored.where(within(time_col, low, high))
            if stored is not None:
                new = new.join(stored.select(*key_list), key_list, "left_anti")
            writer = new.write.mode("append")
            if time_col is not None:
                writer = writer.partitionBy("day")
            writer.parquet(table)
        finally:
            batch.unpersist()

    return sink


def jdbc_merge_by_key(url: str, table: str, keys: Sequence[str], **options: str) -> BatchSink:
    """A ``foreachBatch`` sink that appends new keys to a relational table over JDBC.

    Like :func:`merge_by_key`, a replayed batch adds nothing: the keys of
    the batch's windows already in the table are read back (the query is
    restricted to the batch's ``stream_start`` range, so the database only
    returns that slice) and anti-joined before the append.
    """
    key_list = list(keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        low, high = time_range(batch, "stream_start")
        if low is None:
            return
        # An append of no rows creates the table before the first batch.
        batch.limit(0).write.format("jdbc").options(url=url, dbtable=table, **options).mode("append").save()
        stored = spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
        first, last = F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))
        stored = stored.where(F.col("stream_start").between(first, last)).select(*key_list)
        new = batch.join(stored, key_list, "left_anti")
        new.write.format("jdbc").options(url=url, dbtable=table, **options).mode("append").save()

    return sink
