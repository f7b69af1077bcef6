"""Benchmark decontamination: find test passages in training documents with an FM-index.

Every shard of documents is indexed as a sequence of word numbers: a
suffix array gives the Burrows-Wheeler transform, a wavelet matrix answers
rank queries on it, and only every eighth suffix position is kept.  All
windows of the test items are searched backwards at once; their
occurrences are located by stepping to the next sampled position, and
overlapping ones merge into removal spans.

The test items are the query set.  Tasks write their windows to shared
storage in blocks of a bounded size; every task then searches for one block
at a time, so that neither the number of items nor that of documents is
limited.  Documents are not shuffled.
"""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spikewatch.llm.common import open_store, shared_file_folder

WINDOW = 10
SHARD_WORDS = 1 << 20
# Text of the test items in one block.  Its windows take about 60 times as much memory while they are gathered.
BLOCK_BYTES = 4 << 20
SAMPLE = 8

# Words are runs of digits, letters a-z after lower-casing A-Z, and all characters beyond ASCII.
WORD_BYTES = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling.  Zeros end a run; they differ from each other and sort by place."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        pair = rank * (max(int(rank.max()), n) + 2) + after
        order = np.argsort(pair, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank, step = new, 2 * step
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FmIndex:
    """Backward search over a sequence of runs of positive symbols, each ended by a zero."""

    def __init__(self, symbols: np.ndarray, sample: int = SAMPLE) -> None:
        order = suffix_array(symbols)
        last = symbols[order - 1]
        self.depth = max(1, int(symbols.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.depth))])
        self.levels: list[tuple[np.ndarray, int]] = []
        for bit in reversed(range(self.depth)):
            ones = last >> bit & 1
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]), int(len(last) - ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        # Positions after a zero are kept too, so that no step has to cross one.
        kept = (order % sample == 0) | (symbols[order - 1] == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.places = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, (ones, zeros) in zip(reversed(range(self.depth)), self.levels, strict=True):
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol of the transform at each row."""
        found = np.zeros_like(row)
        for ones, zeros in self.levels:
            one = ones[row + 1] - ones[row]
            found = found << 1 | one
            row = np.where(one == 1, zeros + ones[row], row - ones[row])
        return found

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each pattern; all patterns have one length."""
        # A pattern with a symbol beyond those of the text does not occur.
        live = np.flatnonzero(patterns.max(axis=1) < 1 << self.depth)
        low, high = np.zeros((2, len(patterns)), np.int64)
        high[live] = self.before[-1]
        for k in reversed(range(patterns.shape[1])):
            symbol = patterns[live, k]
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
            if not len(live):
                break
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        found, steps, live = np.zeros_like(row), np.zeros_like(row), np.arange(len(row))
        row = row.copy()
        while len(live):
            at = self.kept[row[live]]
            known = self.kept[row[live] + 1] > at
            found[live[known]] = self.places[at[known]] + steps[live[known]]
            live = live[~known]
            symbol = self.symbol(row[live])
            row[live] = self.before[symbol] + self.rank(symbol, row[live])
            steps[live] += 1
        return found


class TestWindows:
    """All windows of a block of test items, by length, with the items that have them."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                found.setdefault(tuple(words[at : at + size]), set()).add(str(item_id))
        sizes = sorted({len(w) for w in found})
        self.shortest = sizes[0] if sizes else 0
        self.by_size = []
        for size in sizes:
            windows = [w for w in found if len(w) == size]
            self.by_size.append((np.array(windows, np.int64), [sorted(found[w]) for w in windows]))

    def search(self, docs: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """(place of the document, its hit words, items found) for documents with occurrences.

        ``docs`` holds word numbers, 0 for words of no item.
        """
        lengths = np.array([len(d) for d in docs])
        text = np.concatenate([np.append(d, 0) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths + 1)
        first = np.cumsum(lengths + 1) - lengths - 1
        # Runs of known words shorter than every window can't hold one.
        zeros = np.flatnonzero(text == 0)
        run = np.diff(np.concatenate([[-1], zeros]))
        text_at = np.flatnonzero(np.repeat(run > self.shortest, run))
        if not len(text_at):
            return
        index = FmIndex(text[text_at])
        hit = np.zeros(len(text) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for patterns, names in self.by_size:
            low, high = index.search(patterns)
            count = high - low
            which = np.repeat(np.arange(len(patterns)), count)
            row = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
            place = text_at[index.locate(row)]
            np.add.at(hit, place, 1)
            np.add.at(hit, place + patterns.shape[1], -1)
            for doc, window in np.unique(np.stack([owner[place], which], axis=1), axis=0).tolist():
                items.setdefault(doc, set()).update(names[window])
        hit = np.cumsum(hit) > 0
        for doc, names in items.items():
            yield doc, hit[first[doc] : first[doc] + lengths[doc]], sorted(names)


def removal_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of neighbouring hit words, from the first letter to the last."""
    spans: list[list[int]] = []
    before = False
    for word, found in zip(WORD_BYTES.finditer(text), hit.tolist(), strict=True):
        if found and before:
            spans[-1][1] = word.end()
        elif found:
            spans.append([word.start(), word.end()])
        before = found
    return [(a, b) for a, b in spans]


def store_windows(tests: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> list[str]:
    """Write the windows of all test items to shared storage, in blocks of about ``block_bytes`` of text; returns their paths."""
    folder = shared_file_folder(tests.sparkSession, "test-windows")
    items = tests.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def put(block: list[tuple[str, bytes | None]]) -> pa.RecordBatch:
        path = f"{folder}/{uuid.uuid4().hex}"
        files, local = open_store(path)
        with files.open_output_stream(local) as out:
            out.write(pickle.dumps(TestWindows(block, window)))
        return pa.RecordBatch.from_pydict({"path": [path]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                if held >= block_bytes:
                    yield put(block)
                    block, held = [], 0
                block.append((item.as_py(), text.as_py()))
                held += len(block[-1][1] or b"")
        if block:
            yield put(block)

    return sorted(row.path for row in items.repartition(size // block_bytes + 1).mapInArrow(write, "path string").collect())


@lru_cache(maxsize=1)
def _windows_at(path: str) -> TestWindows:
    """One stored block; a task holds no more than one."""
    files, local = open_store(path)
    with files.open_input_stream(local) as block:
        return pickle.loads(block.read())


def _search_shard(docs: list[list[bytes]], blocks: list[str]) -> dict[int, tuple[np.ndarray, set[str]]]:
    """Hit words and found items, by place, of the documents that hold a window of any block."""
    found: dict[int, tuple[np.ndarray, set[str]]] = {}
    for path in blocks:
        tests = _windows_at(path)
        number = tests.numbers.get
        numbered = [np.fromiter((number(w, 0) for w in words), np.int64, len(words)) for words in docs]
        for doc, hit, names in tests.search(numbered) if tests.by_size else ():
            before, items = found.get(doc, (False, set()))
            found[doc] = hit | before, items.union(names)
    return found


def _passages(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as word numbers and byte ranges."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    runs = zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist(), removal_spans(text, hit), strict=True)
    return [{"first": a, "end": b, "from": c, "to": d} for a, b, (c, d) in runs]


def _outside(text: bytes, spans: list[dict[str, int]]) -> str:
    edges = [0, *(e for s in spans for e in (s["from"], s["to"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


def _search(blocks: list[str], cut: bool):
    """A function of a text column that finds the passages of all stored blocks and, with ``cut``, removes them."""
    span = pa.struct([(n, pa.int64()) for n in ("first", "end", "from", "to")])

    fields = "n_words: long, spans: array<struct<first: long, end: long, from: long, to: long>>, items: array<string>"

    @F.arrow_udf(f"struct<{fields}, rest: string>" if cut else f"struct<{fields}>")
    def search(texts: pa.Array) -> pa.Array:
        n_words, spans, items = [], [[] for _ in texts], [[] for _ in texts]
        rest: list[str | None] = [None] * len(texts)
        shard: list[list[bytes]] = []
        start = size = 0
        for at in range(len(texts)):
            shard.append(words_of(texts[at].as_py()))
            n_words.append(len(shard[-1]))
            size += n_words[-1]
            if size >= SHARD_WORDS or at == len(texts) - 1:
                for doc, (hit, names) in _search_shard(shard, blocks).items():
                    spans[start + doc] = _passages(texts[start + doc].as_py(), hit)
                    items[start + doc] = sorted(names)
                    if cut:
                        rest[start + doc] = _outside(texts[start + doc].as_py(), spans[start + doc])
                shard, start, size = [], at + 1, 0
        columns = [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
        names = ["n_words", "spans", "items"]
        return pa.StructArray.from_arrays([*columns, pa.array(rest, pa.string())] if cut else columns, names + ["rest"] * cut)

    return search


def with_test_passages(
    df: DataFrame, tests: DataFrame, window: int = WINDOW, text: str = "text", column: str = "passages", block_bytes: int = BLOCK_BYTES, cut: bool = False
) -> DataFrame:
    """Add a column that tells where documents hold passages of test items.

    ``tests`` has ``item_id`` and ``text``.  An occurrence is ``window``
    consecutive words of an item, or all of a shorter item.  The new column
    has ``n_words``, ``items`` (ids of the items found, as strings, sorted)
    and ``spans``: runs of hit words with their word numbers (``first``,
    ``end``) and UTF-8 byte range (``from``, ``to``).  With ``cut`` it also has
    ``rest``, the text without these runs, null where there are none.  A column of that name
    is replaced, all others stay.  Null texts have no words; a test item
    without words is never found; one without an id is skipped.  Without
    test items nothing is found.
    """
    return df.withColumn(column, _search(store_windows(tests, window, block_bytes), cut)(F.col(text).cast("binary")))


def n_hit(column: str = "passages") -> Column:
    """Number of hit words of a document."""
    return F.aggregate(f"{column}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


@F.arrow_udf(StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_outside(x.as_py() or b"", s.as_py() or []) for x, s in zip(texts, spans, strict=True)], pa.string())


def without_passages(text: str = "text", column: str = "passages") -> Column:
    """The text without its test passages; a null text is empty."""
    return _without(F.col(text).cast("binary"), F.col(column)["spans"])
