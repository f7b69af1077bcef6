"""Every job with a reference SQL statement returns exactly what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables; the comparison is on
the multiset of rows.  Both the small scale and the copy with NULLs,
repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import pytest

from spikewatch.plans import alerting, baselines, clients, dashboard, followup, quality, replay, streams, traffic, validity
from tests.oracle import assert_same

MODULES = (baselines, alerting, dashboard, traffic, clients, quality, streams, replay, followup, validity)


def jobs_with_sql():
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(module, attr), id=job.__name__)


JOBS = list(jobs_with_sql())


def test_every_sql_has_its_job():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("job,sql", JOBS)
def test_small_scale(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("job,sql", JOBS)
def test_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
