"""Orders in which client sessions turn from company to company."""

from __future__ import annotations

from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.config import GROUPING_TASKS
from spikewatch.operators.clients import session_companies
from spikewatch.sources.store import stored


def reading_paths(requests: DataFrame, longest: int = 3, between: int = 2, min_sessions: int = 5, gap: int = 1800) -> DataFrame:
    """Frequent paths: companies that sessions turn to in the same order.

    A session visits a company when it first requests it; companies first
    requested in the same second are visited in order of their ids.  A path is
    two to ``longest`` companies visited in that order, with at most
    ``between`` others from one to the next.  Columns: ``path`` (company ids),
    ``sessions`` (that took it, at least ``min_sessions``) and ``continued``,
    the share of the sessions with all but the last company of the path that went on to it.

    A session has each company once, so it has a path at most once, and paths
    are counted without telling sessions apart.  Each visit opens the same
    bounded number of paths, also in a crawler's session of all companies.
    """
    visits = (
        session_companies(requests, gap)
        .where(F.col("cik").isNotNull())
        .repartition(GROUPING_TASKS, "ip", "session")
        .groupBy("ip", "session", "cik")
        .agg(F.min("first").alias("first"))
    )
    order = Window.partitionBy("ip", "session").orderBy("first", "cik")
    reach = (longest - 1) * (between + 1)
    ahead = visits.select(*[F.lead("cik", n).over(order).alias(f"c{n}") for n in range(reach + 1)])
    # The places of a path's companies after its first one, for every choice of steps.
    places = [
        list(accumulate(steps, initial=0)) for n in range(longest) for steps in product(range(1, between + 2), repeat=n)
    ]
    paths = ahead.select(F.explode(F.array(*[F.array(*[f"c{n}" for n in path]) for path in places])).alias("path"))
    taken = paths.where(F.element_at("path", -1).isNotNull()).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    # The beginning of a frequent path is at least as frequent.
    frequent = stored(taken.where(F.col("sessions") >= min_sessions), "paths")
    begun = frequent.select(F.col("path").alias("start"), F.col("sessions").alias("started"))
    start = F.slice("path", 1, F.size("path") - 1)
    return (
        frequent.where(F.size("path") > 1)
        .withColumn("start", start)
        .join(begun, "start")
        .select("path", "sessions", (F.col("sessions") / F.col("started")).alias("continued"))
    )
