"""Baseline versions, shifted traffic, coordinated clients and shared audiences."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spikewatch.operators import audiences, groups
from spikewatch.operators.baseline import slot_baseline
from spikewatch.operators.shifts import change_points
from spikewatch.operators.validity import baseline_on, baseline_versions
from spikewatch.plans import clients, common


@pytest.mark.parametrize("day", ["2024-03-01", "2024-03-02", "2024-03-16", "2024-04-30"])
def test_earlier_baselines_stay_readable(spark, sf0001, day):
    counts = common.history_counts(spark, sf0001).where("cik IS NOT NULL").persist()
    then = slot_baseline(counts.where(F.col("start") < F.lit(day).cast("timestamp"))).select("start_time", "end_time", "cik", "avg_cnt")
    known = baseline_on(baseline_versions(counts), day).select(*then.columns)
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, then.collect()))


def test_planted_shift_is_found_and_steady_traffic_is_silent(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(28)]
    # Made-up daily counts: one company doubles on the 15th day, one stops, one starts, two are steady.
    series = {1: [10 + n % 2 for n in range(14)] + [21 - n % 2 for n in range(14)], 2: [8] * 10 + [0] * 18, 3: [0] * 20 + [5] * 8, 4: [7] * 28, 5: [3, 4] * 14}
    daily = [(cik, day, n) for cik, counts in series.items() for day, n in zip(days, counts) if n]
    found = change_points(spark.createDataFrame(daily, "cik int, day date, cnt long"), F.array(*map(F.lit, days))).collect()
    assert {r.cik: days.index(r.change_day) for r in found} == {1: 14, 2: 10, 3: 20}
    assert next(r for r in found if r.cik == 2).explained == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_coordinated_clients_equal_brute_force(spark, folder, request):
    folder = request.getfixturevalue(folder)
    sets = defaultdict(set)
    for r in common.history(spark, folder, columns=("ip", "cik")).where("cik IS NOT NULL").distinct().collect():
        sets[r.ip].add(r.cik)
    sets = {ip: s for ip, s in sets.items() if len(s) >= 4}
    group = {ip: ip for ip in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {ip: low if g == high else g for ip, g in group.items()}
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    expected = {(ip, g, len(sets[ip])) for ip, g in group.items() if sizes[g] > 1}
    assert expected and set(map(tuple, clients.coordinated_clients(spark, folder).collect())) == expected


def test_large_groups_of_equal_and_similar_clients(spark):
    # Made-up crawlers: 300 addresses with one list, 300 that each skip one company of it, and a stranger.
    same = [(f"a{n:03}", cik) for n in range(300) for cik in range(20)]
    near = [(f"b{n:03}", cik) for n in range(300) for cik in range(21) if cik != n % 20]
    other = [("c", cik) for cik in range(100, 110)]
    found = groups.coordinated_clients(spark.createDataFrame(same + near + other, "ip string, cik int")).collect()
    assert len(found) == 600 and {r.group_ip for r in found} == {"a000"}


def test_components_of_long_chains(spark):
    chains = [(str(100 * c + n), str(100 * c + n + 1)) for c in range(1, 4) for n in range(40)]
    found = {r.id: r.component for r in groups.components(spark.createDataFrame(chains, "a string, b string")).collect()}
    assert found == {str(100 * c + n + 1): str(100 * c) for c in range(1, 4) for n in range(40)}
    assert groups.components(spark.createDataFrame([], "a string, b string")).isEmpty()


@pytest.mark.parametrize("period", [(None, None), ("2024-03-05", "2024-03-09")])
def test_shared_audiences_are_close_to_exact_counts(spark, sf001, period):
    first, last = period
    seen = common.history(spark, sf001, columns=("ip", "event_time", "cik")).where("event_time IS NOT NULL AND cik IS NOT NULL")
    day = F.to_date("event_time").cast("string")
    seen = seen.where((day >= (first or "0")) & (day <= (last or "9")))
    exact = {r.cik: set(r.ips) for r in seen.groupBy("cik").agg(F.collect_set("ip").alias("ips")).collect()}
    found = clients.audience_overlap(spark, sf001, first, last).collect()
    assert len(found) == 50 * 49 // 2
    assert all(r.shared == len(exact[r.cik] & exact[r.other_cik]) and r.clients == len(exact[r.cik]) for r in found)


def test_sketches_of_large_audiences_merge_within_their_error(spark):
    seen = spark.range(60000).select(
        F.concat(F.lit("10."), "id").alias("ip"), F.timestamp_seconds(F.col("id") % 3 * 86400).alias("event_time"),
        F.explode(F.when(F.col("id") % 2 == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("cik"),
    )
    (pair,) = audiences.shared_audiences(audiences.audiences(audiences.daily_audiences(seen))).collect()
    assert pair.clients == pytest.approx(60000, rel=0.06)
    assert pair.shared == pytest.approx(30000, rel=0.08)
