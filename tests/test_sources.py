"""Sources and sinks: text logs, baseline store and keyed publishing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spikewatch.operators.baseline import build_baseline
from spikewatch.sources.logs import publish, read_logs, to_messages
from spikewatch.sources.store import read_baseline, write_baseline

# Made-up log files: a header, a repeated line and an empty line.
FILES = {
    "2024-01-01/a.csv": [
        "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler",
        "10.0.0.1,2024-01-01,10:00:05,0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
        "10.0.0.1,2024-01-01,10:00:05,0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
        "",
        "10.0.0.2,2024-01-01,10:01:00,0.0,1000002.0,0001000002-24-000001,b.htm,404.0,1.0,0.0,0.0,0.0,1.0,0.0",
    ],
    "2024-01-02/b.csv": [
        "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler",
        "10.0.0.3,2024-01-02,10:00:05,0.0,1000001.0,0001000001-24-000002,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
    ],
}


@pytest.fixture(scope="module")
def log_dir():
    root = tempfile.mkdtemp(prefix="logs-")
    for name, lines in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_read_logs_keeps_every_line(spark, log_dir):
    lines = read_logs(spark, f"{log_dir}/*/*.csv")
    assert lines.count() == sum(len(v) for v in FILES.values())
    assert {os.path.basename(r.file_name) for r in lines.select("file_name").distinct().collect()} == {"a.csv", "b.csv"}


def test_baseline_round_trip_and_no_overwrite(spark, log_dir):
    baseline = build_baseline(read_logs(spark, f"{log_dir}/*/*.csv"))
    path = os.path.join(tempfile.mkdtemp(prefix="baseline-"), "baseline")
    write_baseline(baseline, path)
    assert sorted(map(tuple, read_baseline(spark, path).collect())) == sorted(map(tuple, baseline.collect()))
    with pytest.raises(AnalysisException):
        write_baseline(baseline, path)


def test_publish_keeps_every_line_and_its_key(spark, log_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="topic-"), "topic")
    publish(to_messages(spark.read.text(f"{log_dir}/*/*.csv").selectExpr("value", "_metadata.file_path AS file_name"),
                        "_metadata.file_block_start"), "parquet", path=target)
    got = Counter((r.key, r.value) for r in spark.read.parquet(target).collect())
    want = Counter((v.split(",")[0], v) for lines in FILES.values() for v in lines)
    assert got == want


def test_publish_keeps_the_line_order_over_several_part_files(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    sizes = [300, 5, 2000]
    lines = [f"{'a' if i % 3 else 'b'},{i}" for i in range(sum(sizes))]  # made-up lines, numbered
    at = 0
    for part, size in enumerate(sizes):
        table = pa.table({"value": lines[at : at + size], "file_name": ["logs/x.csv"] * size})
        pq.write_table(table, f"{folder}/part-{part:05d}.parquet", row_group_size=100)
        at += size
    publish(to_messages(spark.read.parquet(folder)), "parquet", path=f"{folder}-topic")
    got = spark.read.parquet(f"{folder}-topic").select("key", F.monotonically_increasing_id().alias("n"), "value").collect()
    for key in ("a", "b"):
        numbers = [int(r.value.split(",")[1]) for r in sorted(got, key=lambda r: r.n) if r.key == key]
        assert numbers == sorted(numbers) and numbers
