"""Locations of the input tables in a data folder.

A data folder holds one Parquet table per input: ``log_lines`` (history
lines with their file name), ``log_messages`` (live broker records) and
``cik_tickers`` (the ticker dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.sources.logs import read_log_table, read_messages


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log_table(spark, table_path(folder, "log_lines"))


def log_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, table_path(folder, "log_messages"))


def cik_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "cik_tickers")).select("cik", "ticker", "name")


def mirror_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines of the mirror host; they are no part of the history."""
    return read_log_table(spark, table_path(folder, "mirror_log_lines"))
