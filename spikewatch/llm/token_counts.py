"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are additive, so a change needs no recount: an inserted document
adds its tokens, a deleted one takes them away, a revised one does both.
Each batch of changes is summed by key, added to the stored totals and
published as their next version, so reading them never goes back to earlier
batches.  A version is there once its small version file is; what a failed
commit leaves behind is not read.  A batch that is committed again changes
nothing.

One writer at a time may commit to a rollup.  Its folder has

* ``totals-<unique>``: the totals of one version, a Parquet table,
* ``versions/<n>``: names the totals and the batch of version n,
* ``batches/<digest>``: marks a batch that some version holds.
"""

from __future__ import annotations

import hashlib
import json
import uuid

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm.common import open_store
from spikewatch.llm.token_files import TEXTS, library_encoder

KEYS = ["source", "lang", "tokenizer_version"]
TOTALS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def token_count(tokenizer: str, text: str = "text") -> Column:
    """Tokens of a text by a tokenizer file; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = library_encoder(tokenizer)
        sizes: list[int] = []
        for at in range(0, len(texts), TEXTS):
            sizes += map(len, encoder.encode(texts[at : at + TEXTS]))
        return pa.array(sizes, pa.int64())

    return count(F.col(text))


def signed_deltas(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to the totals of each key.

    ``changes`` has the key columns, ``change`` (insert, delete or revise),
    ``n_tokens`` (after the change) and ``old_tokens`` (before it).  Null
    counts are 0 and null keys form groups of their own.  Any other change
    is an error.
    """
    known = F.col("change").isin("insert", "delete", "revise")
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    sign = F.when(F.coalesce(known, F.lit(False)), sign).otherwise(F.raise_error(F.lit("unknown kind of change")).cast("int"))
    new = F.when(F.col("change") == "delete", 0).otherwise(F.coalesce("n_tokens", F.lit(0)))
    old = F.when(F.col("change") == "insert", 0).otherwise(F.coalesce("old_tokens", F.lit(0)))
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(new - old).cast("long").alias("tokens"))


def _exists(path: str) -> bool:
    files, local = open_store(path)
    return files.get_file_info(local).type != FileType.NotFound


def _write_whole(path: str, content: dict[str, str]) -> None:
    """Write a small file that is there as a whole or not at all."""
    folder, name = path.rsplit("/", 1)
    files, local = open_store(folder)
    files.create_dir(local, recursive=True)
    draft = f"{local}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(draft) as out:
        out.write(json.dumps(content).encode())
    files.move(draft, f"{local}/{name}")


def latest_version(rollup: str) -> int:
    """Number of the newest version, 0 for none.  Versions have no gaps, so a few of them need a look, however many there are."""
    last, step = 0, 1
    while _exists(f"{rollup}/versions/{last + step}"):
        last, step = last + step, 2 * step
    while step := step // 2:
        if _exists(f"{rollup}/versions/{last + step}"):
            last += step
    return last


def _version(rollup: str, number: int) -> dict[str, str]:
    files, local = open_store(f"{rollup}/versions/{number}")
    with files.open_input_stream(local) as content:
        return json.loads(content.read())


def _batch_mark(rollup: str, batch_id: str) -> str:
    return f"{rollup}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"


def _stored_totals(spark: SparkSession, rollup: str, number: int) -> DataFrame:
    if not number:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{rollup}/{_version(rollup, number)['totals']}")


def commit(rollup: str, batch_id: str, changes: DataFrame) -> None:
    """Add a batch of changes to the totals; committing the same batch again changes nothing.

    After a failure at any point, commit the batch again.
    """
    number = latest_version(rollup)
    if number:
        # The last commit may have failed between its version file and its mark.
        last = _version(rollup, number)["batch"]
        if not _exists(_batch_mark(rollup, last)):
            _write_whole(_batch_mark(rollup, last), {"batch": last})
    if _exists(_batch_mark(rollup, batch_id)):
        return
    both = _stored_totals(changes.sparkSession, rollup, number).unionByName(signed_deltas(changes))
    added = both.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    name = f"totals-{uuid.uuid4().hex}"
    added.where("documents != 0 OR tokens != 0").write.parquet(f"{rollup}/{name}")
    _write_whole(f"{rollup}/versions/{number + 1}", {"totals": name, "batch": batch_id})
    _write_whole(_batch_mark(rollup, batch_id), {"batch": batch_id})


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens of each key over all batches; keys without documents and tokens are left out."""
    return _stored_totals(spark, rollup, latest_version(rollup))
