"""Baseline and alert tables on shared storage, and relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from spikewatch.config import fresh_path

BASELINE_SCHEMA = StructType(
    [
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("cik", IntegerType()),
        StructField("avg_cnt", DoubleType()),
    ]
)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read the table instead of computing it again, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_baseline(baseline: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the baseline as Parquet sorted by slot; by default fail if it exists.

    The live job looks up a few slots at a time, and the order lets it skip
    the rest of the table.

    A baseline is rebuilt whole and published to a new location, so a
    running stream keeps reading the version it started with.
    """
    baseline.sort("start_time", "cik").write.mode(mode).parquet(path)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Open a stored baseline (the static side of the live join)."""
    return spark.read.schema(BASELINE_SCHEMA).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_table(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """A table of a relational database over JDBC.

    For a large table pass ``partitionColumn`` (for example ``cik``),
    ``lowerBound``, ``upperBound`` and ``numPartitions`` so that executors
    read ranges in parallel instead of one connection reading everything.
    """
    return spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", **options: str) -> None:
    """Append a DataFrame to a relational table over JDBC.

    String columns should be declared with ``createTableColumnTypes`` (for
    example ``"ticker VARCHAR(16)"``) when the writer creates the table.
    """
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode(mode).save()
