"""Baselines with periods of validity, and looking up the one valid at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.operators.baseline import SLOT_KEY
from spikewatch.operators.windows import with_slot


def baseline_versions(counts: DataFrame) -> DataFrame:
    """Every baseline that a nightly rebuild would have published, with the days for which it is valid.

    A slot's mean changes only on the day after one with requests, so a row
    stands for all days from ``valid_from`` up to, but not including,
    ``valid_until`` (NULL: still valid).  ``days`` is the number of windows
    behind ``avg_cnt``.  A slot and company has one count for each day, so the
    ordered groups are bounded by the length of the record.
    """
    by_day = Window.partitionBy(*SLOT_KEY).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = with_slot(counts.where(F.col("cik").isNotNull())).select(*SLOT_KEY, F.to_date("start").alias("day"), "cnt")
    return daily.select(
        *SLOT_KEY,
        F.date_add("day", 1).alias("valid_from"),
        F.date_add(F.lead("day").over(by_day), 1).alias("valid_until"),
        F.count(F.lit(1)).over(so_far).alias("days"),
        (F.sum("cnt").over(so_far) / F.count(F.lit(1)).over(so_far)).alias("avg_cnt"),
    )


def baseline_on(versions: DataFrame, day: str) -> DataFrame:
    """The whole baseline that was valid on a date (``yyyy-MM-dd``)."""
    date = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= date) & (F.col("valid_until").isNull() | (F.col("valid_until") > date))
    return versions.where(valid).select(*SLOT_KEY, "days", "avg_cnt")


def as_of(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, values: Sequence[str]) -> DataFrame:
    """Add to each row the ``values`` of the last version whose ``since`` is not after the row's ``at``.

    Both tables are put in one and ordered by time within their keys, so
    each is shuffled once and no row meets more than one version.  Rows
    without a version get NULL.
    """
    every = rows.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    known = versions.select(*keys, F.col(since).alias("_at"), F.lit(0).alias("_kind"), F.struct(*values).alias("_version"))
    order = Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = every.unionByName(known, allowMissingColumns=True).withColumn("_version", F.last("_version", ignorenulls=True).over(order))
    return matched.where("_kind = 1").select("_row.*", *[F.col(f"_version.{v}").alias(v) for v in values])


def spikes_without_hindsight(counts: DataFrame, versions: DataFrame, factor: float = 4) -> DataFrame:
    """Windows above ``factor`` times the baseline that was valid when they began."""
    dated = with_slot(counts.where(F.col("cik").isNotNull())).withColumn("day", F.to_date("start"))
    matched = as_of(dated, versions, SLOT_KEY, "day", "valid_from", ("days", "avg_cnt"))
    scored = matched.withColumn("big_cnt", F.col("avg_cnt") * F.lit(float(factor))).where(F.col("cnt") > F.col("big_cnt"))
    return scored.select("start", "end", "cik", "cnt", "days", "avg_cnt", "big_cnt")
