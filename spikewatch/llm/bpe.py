"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Each piece of text starts as a doubly linked list of its symbols.  A
priority queue holds the merge rank of every neighbouring pair; the lowest
rank is merged first, and entries whose symbols have changed since they
were queued are skipped.  Decoding joins the vocabulary strings of the ids.

Encoding needs no shuffle: every task reads the vocabulary once and keeps
the ids of the text chunks it has met in a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikewatch.llm.common import Held, Memo, PlainWords, chunks, map_batches

TEXTS_AT_ONCE = 200


class MergeTable:
    """Vocabulary, merge ranks and text rules of one tokenizer file.

    The file's own normalisation and splitting rules cut a text into
    pieces; the merges are applied here.  Where these rules drop white
    space, pieces never span a blank, so texts are cut at blanks first and
    each distinct chunk is encoded once.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path} holds a {model['type']} model, not BPE")
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        # A pair of neighbouring ids is one integer; its value is the merge rank and, by rank, the id it becomes.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(self.vocab[left] << 32 | self.vocab[right], len(self.merged))
            self.merged.append(self.vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else r"(?!)"
        )
        rules = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.decoder = rules.normalizer, rules.pre_tokenizer, rules.decoder
        self.drops_blanks = self.splitter is not None and not self.splitter.pre_tokenize_str(" ")
        by_id = {i: s for s, i in [*self.vocab.items(), *self.special.items()]}
        self.strings = pa.array([by_id.get(i, "") for i in range(max(by_id, default=-1) + 1)], pa.string())
        self.plain = PlainWords(self._pieces)
        self.pieces = Memo(lambda piece: array("i", self.merge(piece)).tobytes())
        self.chunks = Memo(self._encode_chunk)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece: merge its pairs in the order of their ranks, leftmost first among equals."""
        if not piece:
            return []
        vocab, ranks = self.vocab, self.ranks
        symbols = [vocab.get(c, -1) for c in piece[:-1]]
        symbols.append(vocab.get(piece[-1] + self.word_end, -1))
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is the rank and the place of the left symbol, as one integer.
        queue = [
            ranks[pair] << 32 | i
            for i in range(end - 1)
            if (pair := symbols[i] << 32 | symbols[i + 1]) in ranks
        ]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if symbols[i] < 0 or j >= end or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged meanwhile
            symbols[i], symbols[j] = new, _ = self.merged[rank], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := new << 32 | symbols[k]) in ranks:
                    heapq.heappush(queue, ranks[pair] << 32 | i)
            if (h := before[i]) >= 0 and (pair := symbols[h] << 32 | new) in ranks:
                heapq.heappush(queue, ranks[pair] << 32 | h)
        return [s for s in symbols if s >= 0]

    def _pieces(self, text: str) -> list[str]:
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [text] if self.splitter is None else [p for p, _ in self.splitter.pre_tokenize_str(text)]

    def _encode_chunk(self, text: str) -> bytes:
        word, mark = self.plain.split(text)
        pieces = self._pieces(text) if word is None else [word, *self.plain.marks[mark]]
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _encode_plain(self, text: str) -> bytes:
        if self.drops_blanks:
            return b"".join(map(self.chunks.__getitem__, chunks(text)))
        return self._encode_chunk(text)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; a null text is empty."""
        if not text:
            return b""
        if not self.special_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special else self._encode_plain(part)
            for part in self.special_pattern.split(text)
            if part
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: their vocabulary strings, joined by the file's decoder.

        A file without a decoder puts one blank between the strings.
        """
        offsets = ids.offsets
        strings = self.strings.take(ids.flatten())
        lists = pa.ListArray.from_arrays(pc.subtract(offsets, offsets[0]), strings)
        if self.decoder is None:
            return pc.binary_join(lists, " ")
        texts: list[str] = []
        # Lists of strings take much memory, so they are made for some texts at a time.
        for start in range(0, len(lists), TEXTS_AT_ONCE):
            texts += [self.decoder.decode(tokens) if tokens else "" for tokens in lists.slice(start, TEXTS_AT_ONCE).to_pylist()]
        return pa.array(texts, pa.string())


def encode(df: DataFrame, tokenizer: str, text: str = "text", keep: str = "doc_id", decoded: bool = False) -> DataFrame:
    """Token ids of every text: ``keep`` and ``ids``, an array of integers.

    With ``decoded`` a column of that name has the text that the ids decode
    to; a task then reads the vocabulary once for both.
    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Null and empty texts give an empty array; repeated rows are
    encoded as often as they occur; further columns are dropped.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = Held.get(MergeTable, tokenizer)
        parts = [known.encode(x) for x in batch.column(1).to_pylist()]
        offsets = np.zeros(len(parts) + 1, np.int32)
        np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(parts))])
        columns = [batch.column(0), pa.ListArray.from_arrays(offsets, ids)]
        if decoded:
            columns.append(known.decode(columns[1]))
        return pa.RecordBatch.from_arrays(columns, names=["key", "ids", "decoded"][: len(columns)])

    key = df.select(keep).schema[0].dataType.simpleString()
    source = df.select(F.col(keep).alias("key"), F.col(text).alias("text"))
    schema = f"key {key}, ids array<int>" + ", decoded string" * decoded
    return map_batches(source, run, schema).withColumnRenamed("key", keep)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", keep: str = "doc_id") -> DataFrame:
    """Texts of token ids: ``keep``, ``ids`` and ``decoded``.  Null or empty ids give an empty text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Held.get(MergeTable, tokenizer).decode(batch.column(1))
        return pa.RecordBatch.from_arrays([*batch.columns, texts], names=["key", "ids", "decoded"])

    key = df.select(keep).schema[0].dataType.simpleString()
    source = df.select(F.col(keep).alias("key"), F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("ids"))
    return map_batches(source, run, f"key {key}, ids array<int>, decoded string").withColumnRenamed("key", keep)
