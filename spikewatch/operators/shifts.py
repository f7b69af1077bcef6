"""Companies whose usual traffic has shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Explained shares closer than this are equal; of equal cuts the earliest counts.
TIE = 1e-9


def change_points(daily: DataFrame, days: Column, min_days: int = 7, min_explained: float = 0.3) -> DataFrame:
    """The day that best splits each company's daily counts into two levels.

    ``daily`` has one row for each company and day with requests (``cik``,
    ``day``, ``cnt``); ``days`` is the sorted array of all days, and a
    company's count is 0 on the others.  A cut leaves at least ``min_days``
    on each side.  It explains the share of the squared deviations that goes
    away when each side is measured from its own mean; companies whose best
    cut explains more than ``min_explained`` are returned.

    Quiet days get no rows.  Between two active days the sum before the cut
    stays the same, and the explained share is then greatest at one end of
    the gap, so only the two ends are looked at.
    """
    total_days = F.size(days)
    company, by_day = Window.partitionBy("cik"), Window.partitionBy("cik").orderBy("place")
    placed = daily.where(F.col("cik").isNotNull()).select("cik", "cnt", F.array_position(days, F.col("day")).cast("int").alias("place"))
    mean = F.col("total") / F.col("n")
    sums = (
        placed.withColumn("n", total_days)
        .withColumn("total", F.sum("cnt").over(company))
        .withColumn("spread", F.sum(F.pow(F.col("cnt") - mean, 2)).over(company) + (F.col("n") - F.count(F.lit(1)).over(company)) * mean * mean)
        .withColumn("before", F.sum("cnt").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("next", F.coalesce(F.lead("place").over(by_day), F.col("n") + 1))
        .withColumn("first", F.row_number().over(by_day) == 1)
    )
    # A gap is a run of cuts with the same sum before them; the first active day also has one in front of it.
    gaps = F.array_compact(F.array(
        F.struct(F.col("place").alias("low"), (F.col("next") - 1).alias("high"), F.col("before")),
        F.when(F.col("first"), F.struct(F.lit(1).alias("low"), (F.col("place") - 1).alias("high"), F.lit(0).cast("long").alias("before"))),
    ))
    ends = sums.where("spread > 0").select("cik", "n", "total", "spread", F.inline(gaps)).select(
        "cik", "n", "total", "spread", "before",
        F.greatest("low", F.lit(min_days)).alias("low"), F.least("high", F.col("n") - min_days).alias("high"),
    ).where("low <= high")
    cuts = ends.select("cik", "n", "total", "spread", "before", F.explode(F.array("low", "high")).alias("cut"))
    cuts = cuts.withColumn("mean_before", F.col("before") / F.col("cut")).withColumn(
        "mean_after", (F.col("total") - F.col("before")) / (F.col("n") - F.col("cut"))
    )
    between = F.col("cut") * F.pow(F.col("mean_before") - mean, 2) + (F.col("n") - F.col("cut")) * F.pow(F.col("mean_after") - mean, 2)
    scored = cuts.withColumn("explained", between / F.col("spread")).withColumn("best", F.max("explained").over(company))
    best = scored.where(F.col("explained") >= F.col("best") - TIE).groupBy("cik").agg(
        F.min_by(F.struct("cut", "mean_before", "mean_after", "explained"), "cut").alias("found")
    )
    return best.where(F.col("found.explained") > min_explained + 1e-6).select(
        "cik", F.get(days, F.col("found.cut")).alias("change_day"), "found.mean_before", "found.mean_after", "found.explained"
    )
