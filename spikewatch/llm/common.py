"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import os
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spikewatch.config import fresh_path

# Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Places of the bitmap that tells rows with a listed key from most others; every executor holds its 8 MB.
KEY_PLACES = 1 << 26

# A-Z to a-z only; other letters keep their case, and no character changes its length.
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Held:
    """Tables that a Python worker keeps for the next tasks of one step.

    Spark uses its Python workers again for later steps, and the tables of
    all of them would add up.  So a worker that begins another step lets go
    of what it holds.
    """

    step: str | None = None
    tables: dict[tuple, object] = {}

    @classmethod
    def begin(cls, step: str) -> None:
        if cls.step != step and cls.tables:
            cls.tables.clear()
            gc.collect()
        cls.step = step

    @classmethod
    def get(cls, make: Callable, path: str):
        """What ``make`` builds from the file at ``path``."""
        if (make, path) not in cls.tables:
            cls.tables[make, path] = make(path)
        return cls.tables[make, path]


def map_tasks(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` in workers that hold no tables of earlier steps."""
    step = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Held.begin(step)
        yield from fn(batches)

    return df.mapInArrow(run, schema)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; a batch for which it returns None adds no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return map_tasks(df, run, schema)


def split_by_keys(df: DataFrame, keys: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` to join with ``keys``, and those that have none of them.

    A join of two large tables shuffles every text, also where few texts have
    a partner.  Here a bitmap of hashed keys finds most texts without one, and
    they stay where they are.  The first part holds all rows with a listed key
    and a few others, so it still has to be joined.  Both inputs are read
    more than once.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(KEY_PLACES))
    block, bit = F.shiftright(place, 15).alias("key block"), place.bitwiseAND(0x7FFF)
    # Keys are dealt to the tasks of their blocks first; else every task would make all blocks.
    blocks = keys.select(block, bit.alias("bit")).repartition("key block").groupBy("key block").agg(F.bitmap_construct_agg("bit").alias("key bits"))
    marked = df.withColumns({"key block": block, "key bit": bit.cast("int")}).join(F.broadcast(blocks), "key block", "left")
    byte = F.conv(F.hex(F.substring("key bits", F.shiftright("key bit", 3) + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, F.col("key bit") % 8) == 1, F.lit(False))
    added = ("key block", "key bit", "key bits")
    return marked.where(listed).drop(*added), marked.where(~listed).drop(*added)


def shared_file_folder(spark: SparkSession, name: str) -> str:
    """A new folder on shared storage for files that tasks write themselves."""
    path = fresh_path(spark, name)
    files, local = open_store(path)
    files.create_dir(local, recursive=True)
    return path


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (local or mounted, HDFS, S3 or GCS) and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """What ``fn`` makes of each key, computed on first use.

    Emptied when it holds ``limit`` entries or about ``size`` bytes.
    """

    def __init__(self, fn: Callable, limit: int = 600_000, size: int = 64_000_000) -> None:
        super().__init__()
        self.fn, self.limit, self.size, self.held = fn, limit, size, 0

    def __missing__(self, key):
        value = self.fn(key)
        # An entry takes about 100 bytes beside its key and value.
        self.held += sys.getsizeof(key) + sys.getsizeof(value) + 100
        if len(self) >= self.limit or self.held > self.size:
            self.clear()
            self.held = 0
        self[key] = value
        return value


def chunks(text: str) -> list[str]:
    """The text between blanks and line feeds, empty strings included."""
    return text.replace("\n", " ").split(" ")


class PlainWords:
    """Latin words with at most one mark after them, as the text rules of a tokenizer leave them.

    ``pieces`` cuts a text into pieces by those rules.  They are tried on
    every letter and mark once; most chunks of a text are such words, and
    their pieces follow without running the rules again.
    """

    def __init__(self, pieces: Callable[[str], list[str]]) -> None:
        self.letters: dict[int, str] = {}
        for char in filter(str.isalpha, map(chr, range(0x250))):
            made = pieces(char * 2)
            half = made[0][: len(made[0]) // 2] if len(made) == 1 else ""
            if half and half * 2 == made[0]:
                self.letters[ord(char)] = half
        self.marks: dict[str, list[str]] = {"": []}
        for mark in ".,;:!?)":
            made = pieces("a" + mark)
            if len(made) == 2 and made[0] == "a":
                self.marks[mark] = made[1:]
        self.pattern = re.compile("[" + "".join(map(chr, self.letters)) + "]+" if self.letters else r"(?!)")

    def split(self, chunk: str) -> tuple[str | None, str]:
        """The piece of the word and its mark; None for any other chunk."""
        word = self.pattern.match(chunk)
        if word and (mark := chunk[word.end() :]) in self.marks:
            return word[0].translate(self.letters), mark
        return None, ""
