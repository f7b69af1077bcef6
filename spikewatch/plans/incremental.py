"""A baseline maintained day by day from stored per-slot sums."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from spikewatch.operators.baseline import SLOT_KEY
from spikewatch.operators.windows import with_slot
from spikewatch.sources.store import read_if_exists

SUMS_SCHEMA = "start_time string, end_time string, cik int, total long, windows long"
LEDGER_SCHEMA = StructType([StructField("day", DateType()), StructField("version", IntegerType())])


def added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*SLOT_KEY).agg(F.sum("total").alias("total"), F.sum("windows").alias("windows"))


class BaselineState:
    """Per-(slot, company) sums of window counts, kept under one folder.

    ``root/state/v<N>`` holds the sums (start_time, end_time, cik, total,
    windows) that merge N wrote; ``root/days`` is the ledger of merged days
    and the merge that added each.  A merge writes its sums before recording
    its days, so a failed merge leaves the state as it was and is simply
    redone.

    Sums are not rewritten with every day.  Merge N covers itself and the
    merges before it down to N without its lowest binary digit: merge 5 holds
    its own days, merge 6 those of 5 and 6, merge 8 all eight.  A row is
    thereby rewritten about log2(merges) / 2 times in all, and the baseline is read from
    at most log2(merges) + 1 tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _ledger(self) -> dict[date, int]:
        """Merged days, each with the version that first included it."""
        ledger = read_if_exists(self.spark, f"{self.root}/days", LEDGER_SCHEMA)
        return {} if ledger is None else dict(ledger.collect())

    def _tables(self, version: int, covered: int = 0) -> list[str]:
        """Tables that together hold the merges after ``covered`` up to ``version``."""
        found = []
        while version > covered:
            found.append(f"{self.root}/state/v{version}")
            version &= version - 1
        return found

    def _sums(self, tables: list[str]) -> DataFrame:
        return self.spark.read.schema(SUMS_SCHEMA).parquet(*tables)

    def merge(self, day_counts: DataFrame) -> bool:
        """Merge window counts (with a ``day`` column) of days not merged yet.

        Returns False when every day in the input was merged before, in which
        case nothing is written.
        """
        ledger = self._ledger()
        days = [r.day for r in day_counts.select("day").distinct().collect() if r.day not in ledger]
        if not days:
            return False
        version = max(ledger.values(), default=0) + 1
        new = with_slot(day_counts.where(F.col("day").isin(days)))
        sums = new.select(*SLOT_KEY, F.col("cnt").alias("total"), F.lit(1).cast("long").alias("windows"))
        earlier = self._tables(version - 1, covered=version & (version - 1))
        if earlier:
            sums = sums.unionByName(self._sums(earlier))
        sums = added_up(sums)
        sums.write.mode("overwrite").parquet(f"{self.root}/state/v{version}")
        merged = self.spark.createDataFrame([(d, version) for d in days], LEDGER_SCHEMA)
        merged.coalesce(1).write.mode("append").parquet(f"{self.root}/days")
        return True

    def baseline(self) -> DataFrame:
        """The current baseline: totals, window counts and their mean."""
        version = max(self._ledger().values(), default=0)
        if not version:
            raise RuntimeError("no day has been merged yet")
        return added_up(self._sums(self._tables(version))).select(
            *SLOT_KEY,
            F.col("total").cast("long"),
            F.col("windows").cast("long"),
            (F.col("total") / F.col("windows")).alias("avg_cnt"),
        )
