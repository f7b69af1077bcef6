"""Token id files: patched frame-of-reference blocks with an index of their starts.

A file holds one stream of unsigned 32-bit ids, cut into blocks.  Each
block stores its ids less their minimum, packed at the width that a given
share of them fits; the few larger ones keep their low bits in place and
their high bits in an exception list.  A footer has the start of every
block and the end of every document, so that a reader can seek to either.

    "PFOR1\\n" | blocks | footer (JSON, deflated) | its length, 4 bytes
    block: minimum u32, count u32, exceptions u32, width u8, packed bits,
           places u32 and high bits u32 of the exceptions

Texts are dealt to files by ranges of their ids, so that the files in
order hold the documents in order.  Files are written to shared storage by
the tasks under names of their own; only those listed in the manifest,
which Spark commits, belong to the result, so a repeated task does no harm.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikewatch.llm.common import Memo, PlainWords, open_store, shared_file_folder
from spikewatch.sources.store import stored

MAGIC = b"PFOR1\n"
BLOCK = 4096
FIT = 0.95
CACHE_ENTRIES = 600_000
# Texts encoded together: the more, the fewer look-ups of words that they share.
TEXTS = 2048


def pack_block(ids: np.ndarray, fit: float = FIT) -> bytes:
    """One block of at most 2**32 - 1 ids; ``fit`` is the share that the packed width must hold."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    width = int(np.partition(rest, k := min(len(rest) - 1, int(fit * len(rest))))[k]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    large = np.flatnonzero(rest >> np.uint64(width)).astype("<u4")
    high = (rest[large] >> np.uint64(width)).astype("<u4")
    head = struct.pack("<IIIB", low, len(ids), len(large), width)
    return head + np.packbits(bits, bitorder="little").tobytes() + large.tobytes() + high.tobytes()


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    low, count, exceptions, width = struct.unpack_from("<IIIB", data, start)
    start += 13
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    if width:
        packed = np.frombuffer(data, np.uint8, size, start)
        bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(data, "<u4", exceptions, start + size)
    high = np.frombuffer(data, "<u4", exceptions, start + size + 4 * exceptions)
    ids[places] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(low)


class TokenFileWriter:
    """Writes documents one after another; only the unfinished block is kept in memory."""

    def __init__(self, out, block: int = BLOCK) -> None:
        self.out, self.block = out, block
        self.size, self.total, self.waiting = len(MAGIC), 0, np.empty(0, "<u4")
        self.starts: list[int] = []
        self.docs: list[int | None] = []
        self.ends: list[int] = []
        out.write(MAGIC)

    def _flush(self, ids: np.ndarray) -> None:
        data = pack_block(ids)
        self.starts.append(self.size)
        self.size += len(data)
        self.out.write(data)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.total)
        self.waiting = np.concatenate([self.waiting, ids])
        full = len(self.waiting) // self.block * self.block
        for at in range(0, full, self.block):
            self._flush(self.waiting[at : at + self.block])
        self.waiting = self.waiting[full:]

    def close(self) -> None:
        if len(self.waiting):
            self._flush(self.waiting)
        footer = {"ids": self.total, "block": self.block, "starts": self.starts, "docs": self.docs, "ends": self.ends}
        data = zlib.compress(json.dumps(footer).encode())
        self.out.write(data + struct.pack("<I", len(data)))


def read_token_file(file) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, ids before it in the file, its ids) for every document; ``file`` is opened for random access."""
    size = file.size()
    (length,) = struct.unpack("<I", file.read_at(4, size - 4))
    footer = json.loads(zlib.decompress(file.read_at(length, size - 4 - length)))
    if file.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a token id file")
    bounds = [*footer["starts"], size - 4 - length]
    waiting, at, block = np.empty(0, np.uint32), 0, 0
    for doc_id, end in zip(footer["docs"], footer["ends"], strict=True):
        parts, have = [waiting], len(waiting)
        while have < end - at:
            parts.append(unpack_block(file.read_at(bounds[block + 1] - bounds[block], bounds[block])))
            have += len(parts[-1])
            block += 1
        ids = np.concatenate(parts)
        yield doc_id, at, ids[: end - at]
        waiting, at = ids[end - at :], end


class LibraryEncoder:
    """The tokenizers library over many texts.

    Where the tokenizer drops white space, its tokens never span a blank;
    each distinct chunk between blanks is then encoded once and kept in a
    bounded cache.  Plain words skip the library's text rules, which take
    longer than its merges.
    """

    def __init__(self, path: str) -> None:
        self.rules = Tokenizer.from_file(path)
        self.rules.no_truncation()
        self.rules.no_padding()
        splitter, self.model = self.rules.pre_tokenizer, self.rules.model
        special = [t.content for t in self.rules.get_added_tokens_decoder().values()]
        self.by_chunk = splitter is not None and not splitter.pre_tokenize_str(" ") and not any(" " in t for t in special)
        self.plain = PlainWords(self._pieces if self.by_chunk else lambda text: [])
        self.known: dict[str, bytes] = {}
        self.pieces = Memo(lambda piece: array("I", [t.id for t in self.model.tokenize(piece)]).tobytes(), CACHE_ENTRIES)

    def _pieces(self, text: str) -> list[str]:
        normal = self.rules.normalizer
        text = normal.normalize_str(text) if normal is not None else text
        return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        made = self.rules.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in made]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet."""
        odd = []
        for chunk in chunks:
            word, mark = self.plain.split(chunk)
            if word is None:
                odd.append(chunk)
            else:
                self.known[chunk] = b"".join(map(self.pieces.__getitem__, [word, *self.plain.marks[mark]]))
        self.known.update(zip(odd, self._encode(odd), strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; a null text has none."""
        if not len(texts):
            return []
        texts = texts.fill_null("")
        if not self.by_chunk:
            return [np.frombuffer(x, "<u4") for x in self._encode(texts.to_pylist())]
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = cut.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        self._learn([c for c in distinct if c not in self.known])
        parts = [self.known[c] for c in distinct]
        ends = np.cumsum([0, *map(len, parts)]) // 4
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<u4")).take(found.indices)
        bounds = ids.offsets.to_numpy()[np.cumsum([0, *pc.list_value_length(cut).to_pylist()])]
        return np.split(ids.values.to_numpy(), bounds[1:-1])


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder for each file and Python process."""
    return LibraryEncoder(path)


def write_token_files(df: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending ``key`` order.

    Returns the manifest, a stored table with a row for each file: ``path``,
    ``first_key``, ``n_docs``, ``n_ids`` and ``start``, the number of ids in
    the files before it.  Null texts are empty documents (only the end id);
    an empty table gives an empty manifest; rows of one key stay side by
    side; further columns are not read.  A null key comes first.
    """
    spark = df.sparkSession
    folder = shared_file_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path, first = None, "", None
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(keys), TEXTS):
                encoded = library_encoder(tokenizer).encode(texts[at : at + TEXTS])
                for doc_id, ids in zip(keys[at : at + TEXTS], encoded, strict=True):
                    if writer is None:
                        path, first = f"{folder}/{uuid.uuid4().hex}.ids", doc_id
                        files, local = open_store(path)
                        writer = TokenFileWriter(files.open_output_stream(local))
                    writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "first_key": pa.array([first], pa.int64()), "n_docs": [len(writer.docs)], "n_ids": [writer.total]}
            )

    source = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = source.repartitionByRange("key").sortWithinPartitions("key")
    files = stored(ordered.mapInArrow(write, "path string, first_key long, n_docs long, n_ids long"), "token-manifest")
    # One row for each file: a single task orders file totals, never documents.
    before = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the documents of a manifest back: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files, local = open_store(path)
                with files.open_input_file(local) as file:
                    rows = [
                        (doc_id, start + before, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, before, ids in read_token_file(file)
                    ]
                keys, starts, sizes, sums = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (keys, starts, sizes, sums)],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    # A task for each file; without the number Spark would put these few rows into one task.
    paths = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return paths.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
