"""The day-by-day baseline: what is stored, read and redone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from spikewatch.plans.incremental import BaselineState


def day_counts(spark, day: int, cnt: int):
    """One made-up window of two companies on a day; the second one comes every other day."""
    start = dt.datetime(2024, 1, day, 10)
    rows = [(start, start + dt.timedelta(minutes=5), cik, cnt) for cik in (1, 2)[: 1 + day % 2]]
    return spark.createDataFrame(rows, "start timestamp, end timestamp, cik int, cnt long").withColumn("day", F.to_date("start"))


def test_sums_are_right_after_every_merge(spark):
    root = tempfile.mkdtemp(prefix="incremental-")
    state, want = BaselineState(spark, root), {}
    for day in range(1, 10):
        if day == 7:
            # A merge that died after it wrote its sums and before it recorded its day.
            day_counts(spark, 30, 999).write.parquet(f"{root}/state/v7")
        assert state.merge(day_counts(spark, day, day)) and not state.merge(day_counts(spark, day, 50))
        for cik in (1, 2)[: 1 + day % 2]:
            total, windows = want.get(cik, (0, 0))
            want[cik] = total + day, windows + 1
        got = state.baseline().collect()
        assert {r.cik: (r.total, r.windows) for r in got} == want and len(got) == len(want)
        assert {r.cik: r.avg_cnt for r in got} == {cik: total / windows for cik, (total, windows) in want.items()}


def test_few_tables_are_read(spark):
    state = BaselineState(spark, "state")
    names = [os.path.basename(t) for t in state._tables(1023)]
    assert len(names) == 10 and names[:2] == ["v1023", "v1022"]
    assert [os.path.basename(t) for t in state._tables(1024)] == ["v1024"]
