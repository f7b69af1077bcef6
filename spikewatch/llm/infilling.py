"""Fill-in-the-middle texts: the middle of a document moves to its end.

A model trained on such texts learns to fill gaps.  A text is cut at two
places between its units: runs of Latin letters, and every other character
by itself.  The text is read in blocks of fixed size; a Fenwick tree holds
the units and characters of the blocks, a descent through it finds the
block of each cut, and only that block is searched for the exact place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.common import map_batches

BLOCK_BYTES = 1024

# Marks in front of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class TextBlocks:
    """The units and characters of a UTF-8 text, counted by block in a Fenwick tree."""

    def __init__(self, data: bytes, block: int = BLOCK_BYTES) -> None:
        self.size, self.block = len(data), block
        values = np.frombuffer(data, np.uint8)
        letter = ((values | 0x20) - np.uint8(97)) < 26
        self.characters = (values & 0xC0) != 0x80
        self.units = self.characters.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        starts = np.arange(0, len(values), block)
        counts = [np.add.reduceat(marks, starts, dtype=np.int64).tolist() if len(starts) else [] for marks in (self.units, self.characters)]
        self.n_units, self.n_characters = map(sum, counts)
        self.tree = [(0, 0), *zip(*counts, strict=True)]
        for i in range(1, len(self.tree)):
            parent = i + (i & -i)
            if parent < len(self.tree):
                self.tree[parent] = (self.tree[parent][0] + self.tree[i][0], self.tree[parent][1] + self.tree[i][1])

    def after(self, units: int) -> tuple[int, int]:
        """Where the first ``units`` units end, in bytes and in characters."""
        if units >= self.n_units:
            return self.size, self.n_characters
        blocks = passed = characters = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if blocks + step < len(self.tree) and passed + self.tree[blocks + step][0] <= units:
                blocks += step
                passed += self.tree[blocks][0]
                characters += self.tree[blocks][1]
        start = blocks * self.block
        place = int(np.flatnonzero(self.units[start : start + self.block])[units - passed])
        return start + place, characters + int(np.count_nonzero(self.characters[start : start + place]))


def draws(key: str, seed: int = 1) -> Column:
    """Four numbers below 2**32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def infill(
    df: DataFrame, text: str = "text", keep: str = "doc_id", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Each text with its middle at the end, or as it is.

    Columns: ``keep``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain`` for
    ``plain_percent`` of the texts, for empty and null ones and for those
    that hold one of the marks; plain texts have no ``*_chars``.  The choice
    depends on ``keep`` and ``seed`` only, so repeated rows are cut alike.  An
    empty table gives an empty table; further columns are dropped.
    """

    def cut(data: bytes, drawn: list[int]) -> tuple:
        blocks = TextBlocks(data)
        n = blocks.n_units
        if not data or PREFIX in data or SUFFIX in data or MIDDLE in data or drawn[2] % 100 >= 100 - plain_percent:
            return n, "plain", None, None, data
        first, last = sorted((drawn[0] % (n + 1), drawn[1] % (n + 1)))
        (a, prefix_chars), (b, chars) = blocks.after(first), blocks.after(last)
        prefix, suffix = PREFIX + data[:a], SUFFIX + data[b:]
        form = "spm" if drawn[3] % 100 < suffix_first_percent else "psm"
        ends = (suffix, prefix) if form == "spm" else (prefix, suffix)
        return n, form, prefix_chars, chars - prefix_chars, b"".join((*ends, MIDDLE, data[a:b]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [cut(data, drawn) for data, drawn in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*made, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns[:-1], columns[-1].cast(pa.string())], names=names)

    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output"]
    kind = df.select(keep).schema[0].dataType.simpleString()
    source = df.select(F.col(keep).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"), draws(keep, seed).alias("drawn"))
    schema = f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_batches(source, lambda batch: run(batch) if batch.num_rows else None, schema).withColumnRenamed("key", keep)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`infill` made an output of."""
    parts = F.split(output, "<[PSM]>", 4)
    first, last = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))
    middle = F.get(parts, F.lit(3))
    return (
        F.when(F.col(form) == "psm", F.concat(first, middle, last))
        .when(F.col(form) == "spm", F.concat(last, middle, first))
        .otherwise(F.col(output))
    )
