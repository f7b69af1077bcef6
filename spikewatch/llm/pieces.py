"""SentencePiece encoding and decoding with a public merge-type vocabulary.

A text starts as single characters.  An agenda holds every two neighbours
that together are in the vocabulary; the pair with the best score is joined
first, the leftmost among equals, and entries whose symbols have changed
since are skipped.  Characters outside the vocabulary become their bytes.

Encoding and decoding are one step without a shuffle: a task reads the vocabulary
once and keeps the ids of the words that it has met in a bounded cache.
"""

from __future__ import annotations

import codecs
import heapq
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spikewatch.llm.common import Memo, map_batches

# The mark that stands for a blank in a model's pieces.  Texts and pieces are held with blanks, which take less memory.
MARK, BLANK = "▁", " "

CACHE_BYTES = 100_000_000
TEXTS_AT_ONCE = 200
# Letters up to which a word's pairs are searched one by one, which is faster than a heap for so few.
FEW = 40

# Undecodable bytes are shown one by one.
codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceTable:
    """Pieces, scores and text rules of one model file."""

    def __init__(self, path: str) -> None:
        self.library = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        bytes_ = [i for i in ids if model.is_byte(i)]
        if len(bytes_) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i).replace(MARK, BLANK): i for i in plain}
        self.ids = pieces
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in bytes_}
        # Places in the order of the scores; pieces of one score share a place.
        places = {score: n for n, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self.places = {piece: places[model.get_score(i)] for piece, i in pieces.items() if len(piece) > 1}
        self.longest = max(map(len, pieces), default=1)
        self.words = re.compile(self._safe_cuts(pieces), re.DOTALL)
        self.known = Memo(lambda word: array("i", self.merge(word)).tobytes(), size=CACHE_BYTES)
        self.strings = [b""] * len(ids)
        for piece, i in pieces.items():
            self.strings[i] = piece.encode()
        for value, i in self.byte_ids.items():
            self.strings[i] = bytes([value])
        for i in filter(model.is_unknown, ids):
            self.strings[i] = model.decode([i]).encode()
        self.opens_with_blank = {i for piece, i in pieces.items() if piece.startswith(BLANK)}

    @staticmethod
    def _safe_cuts(pieces: dict[str, int]) -> str:
        """A pattern of the parts of a text that no piece can span.

        Parts begin at blanks, and they end at line feeds and between a letter and a
        mark, as far as the vocabulary has no piece across such a place.
        """
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            return ".+"
        marks = set(string.punctuation) - {b for piece in pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        line = "" if any("\n" in piece and len(piece) > 1 for piece in pieces) else "\n"
        ends = "".join(map(re.escape, sorted({*marks, BLANK, *line})))
        return f"{BLANK}*[^\\W\\d_]+(?=[{ends}]|\\Z)|{line or '(?!)'}|{BLANK}*[^{BLANK}{line}]+|{BLANK}+"

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        out: list[int] = []
        for symbol in self.join_few(word) if len(word) <= FEW else self.join_many(word):
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return out

    def join_few(self, word: str) -> list[str]:
        """The symbols of a short word.  Its agenda is a plain list, searched for the best pair each time."""
        place, none = self.places.get, len(self.strings)
        symbols = list(word)
        agenda = [place(a + b, none) for a, b in zip(word, word[1:])]
        while agenda and (best := min(agenda)) < none:
            left = agenda.index(best)
            symbols[left] = pair = symbols[left] + symbols.pop(left + 1)
            del agenda[left]
            if left < len(agenda):
                agenda[left] = place(pair + symbols[left + 1], none)
            if left:
                agenda[left - 1] = place(symbols[left - 1] + pair, none)
        return symbols

    def join_many(self, word: str) -> list[str]:
        """The symbols of a word of any length, in time that grows little faster than the word."""
        place, symbols, end = self.places.get, list(word), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is one integer: the place of the score, the left symbol and the length of the pair.
        by_left = self.longest + 1
        by_place = by_left * (end + 1)
        agenda = [p * by_place + i * by_left + 2 for i in range(end - 1) if (p := place(word[i : i + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            left, length = divmod(heapq.heappop(agenda) % by_place, by_left)
            right, symbol = after[left], symbols[left]
            if not symbol or right >= end or len(symbol) + len(symbols[right]) != length:
                continue  # stale: one of the two has been joined with another symbol
            symbols[left], symbols[right] = pair, _ = symbol + symbols[right], ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                joined = pair + symbols[following]
                if (p := place(joined)) is not None:
                    heapq.heappush(agenda, p * by_place + left * by_left + len(joined))
            if (previous := before[left]) >= 0:
                joined = symbols[previous] + pair
                if (p := place(joined)) is not None:
                    heapq.heappush(agenda, p * by_place + previous * by_left + len(joined))
        return [*filter(None, symbols)]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; a null text is empty."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.words.findall(self.library.normalize(text).replace(MARK, BLANK))))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that every text gets in front."""
        data = b"".join(map(self.strings.__getitem__, ids)).decode(errors="each-byte")
        first = next((i for i in ids if self.strings[i]), None)
        return data[1:] if first in self.opens_with_blank else data


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """One table for each file and Python process."""
    return PieceTable(path)


def encode(df: DataFrame, model: str, text: str = "text", keep: str = "doc_id") -> DataFrame:
    """Token ids of every text and the text that they decode to.

    ``model`` is the path of a model file that every executor can read.
    Columns: ``keep``, ``ids``, ``decoded`` and ``checked``, whether the
    sentencepiece library gives the same ids for the text, compared batch by
    batch.  Null and empty texts give no ids and an empty
    text; repeated rows are encoded as often as they occur, an empty table
    gives an empty table, and further columns are dropped.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = piece_table(model)
        coded, decoded, checked = [np.zeros(0, np.int32)], [], []
        # Lists of ids take much memory, so the library's are held for some texts at a time.
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = [text or "" for text in batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()]
            for text, expected in zip(texts, table.library.encode(texts, num_threads=1), strict=True):
                coded.append(np.frombuffer(table.encode(text), np.int32))
                ids = coded[-1].tolist()
                decoded.append(table.decode(ids))
                checked.append(ids == expected)
        offsets = np.cumsum([len(ids) for ids in coded], dtype=np.int32)
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(coded)))
        return pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(decoded, pa.string()), pa.array(checked, pa.bool_())], names=["key", "ids", "decoded", "checked"])

    key = df.select(keep).schema[0].dataType.simpleString()
    source = df.select(F.col(keep).alias("key"), F.col(text).alias("text"))
    return map_batches(source, run, f"key {key}, ids array<int>, decoded string, checked boolean").withColumnRenamed("key", keep)


def decode(df: DataFrame, model: str, ids: str = "ids", keep: str = "doc_id") -> DataFrame:
    """Texts of token ids: ``keep`` and ``decoded``.  Null or empty ids give an empty text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [piece_table(model).decode(row or []) for row in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "decoded"])

    key = df.select(keep).schema[0].dataType.simpleString()
    source = df.select(F.col(keep).alias("key"), F.col(ids).cast("array<int>").alias("ids"))
    return map_batches(source, run, f"key {key}, decoded string").withColumnRenamed("key", keep)
