"""Reading paths against a plain definition, with other parameters than the job's."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from spikewatch.operators.paths import reading_paths

START = dt.datetime(2024, 1, 1)


def made_up_requests() -> list[tuple]:
    """Made-up clients with breaks, requests in one second, missing values and one that reads every company."""
    rnd, rows = random.Random(3), []
    for client in range(40):
        second = 0
        for _ in range(rnd.randint(1, 40)):
            second += rnd.choice([0, 0, 5, 60, 1800, 1801, 9000])
            rows.append((f"client{client}", START + dt.timedelta(seconds=second), rnd.choice([None, 1, 2, 3, 4, 5, 6])))
    rows += [("crawler", START + dt.timedelta(seconds=n), n) for n in range(3000)]
    return [*rows, (None, START, 1), ("client1", None, 2)]


def plain_paths(rows: list[tuple], longest: int, between: int, least: int) -> dict[tuple, tuple[int, float]]:
    times = defaultdict(list)
    for ip, when, cik in rows:
        if ip is not None and when is not None:
            times[ip].append((when, cik))
    counts = Counter()
    for visits in times.values():
        visits.sort(key=lambda v: v[0])
        sessions, last = [], None
        for when, cik in visits:
            if last is None or (when - last).total_seconds() > 1800:
                sessions.append({})
            last = when
            if cik is not None:
                sessions[-1].setdefault(cik, when)
        for seen in sessions:
            order = sorted(seen, key=lambda cik: (seen[cik], cik))
            for at in range(len(order)):
                span = range(at + 1, min(len(order), at + (longest - 1) * (between + 1) + 1))
                for n in range(longest):
                    for rest in combinations(span, n):
                        places = (at, *rest)
                        if all(b - a <= between + 1 for a, b in zip(places, places[1:])):
                            counts[tuple(order[p] for p in places)] += 1
    return {p: (n, n / counts[p[:-1]]) for p, n in counts.items() if len(p) > 1 and n >= least}


@pytest.mark.parametrize("longest,between,least", [(2, 0, 1), (3, 2, 5), (4, 1, 2)])
def test_paths_equal_the_plain_definition(spark, longest, between, least):
    rows = made_up_requests()
    requests = spark.createDataFrame(rows, "ip string, event_time timestamp, cik int").repartition(5)
    found = reading_paths(requests, longest, between, least).collect()
    got = {tuple(r.path): (r.sessions, pytest.approx(r.continued)) for r in found}
    assert len(got) == len(found) and got == plain_paths(rows, longest, between, least)


def test_no_requests_have_no_paths(spark):
    assert reading_paths(spark.createDataFrame([], "ip string, event_time timestamp, cik int")).isEmpty()
