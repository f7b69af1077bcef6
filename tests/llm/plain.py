"""The corpus operators by their plainest definition, one text at a time, to compare results with."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter
from functools import lru_cache

import xxhash

SPACES = r"[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def repeated_strings(docs: dict[int, str | None], length: int) -> dict[int, tuple[int, int, bytes]]:
    """(removed bytes, removed runs, kept bytes) of each document."""
    seen, out = set(), {}
    for key in sorted(docs):
        data = (docs[key] or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in seen:
                cut[i : i + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, c in zip(data, cut, strict=True) if not c)
        out[key] = sum(cut), len(re.findall(rb"\x01+", bytes(cut))), kept
    return out


def simhash(text: str | None, shingle: int = 4) -> int:
    words = re.findall(SPACES, lower(text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs: dict[int, str | None], radius: int = 4) -> dict[int, int]:
    prints = {k: simhash(t) for k, t in docs.items()}
    group = {k: k for k in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def benchmark_hits(docs: dict[int, str | None], items: dict[int, str | None], window: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    """(words, hit words, items found) of each document."""

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows: dict[tuple[str, ...], set[str]] = {}
    for item, text in items.items():
        w = words(text)
        for i in range(len(w) - min(window, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for key, text in docs.items():
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out[key] = len(w), len(hit), sorted(found)
    return out


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(SPACES, text)
    lines = text.split("\n")
    repeated = sum(bool(re.search(SPACES, x)) and x in lines[:i] for i, x in enumerate(lines))
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    hit = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def archive_rows(pages: dict[int, str | None]) -> dict[int, tuple[int, str, str, int | None]]:
    first: dict[bytes, int] = {}
    out = {}
    for key in sorted(pages):
        data = (pages[key] or "").encode()
        origin = first.setdefault(data, key)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[key] = len(data), digest, "response" if origin == key else "revisit", None if origin == key else origin
    return out


def kneser_ney(counts: dict[str, tuple[int, int]], discount: float, prior: float) -> tuple[dict[str, float], dict[str, float]]:
    """Log-likelihood differences by sequence, and by context for letters not seen in it, of (toxic, ordinary) counts."""
    tails = {s[i:] for s in counts for i in range(len(s))}
    follows = Counter(s[1:] for s in tails if len(s) > 1)
    total, kinds = Counter(), Counter()
    for sequence, n in follows.items():
        total[sequence[:-1]] += n
        kinds[sequence[:-1]] += 1
    letters = max(1, len({s[-1] for s in counts}))

    @lru_cache(maxsize=None)
    def shared(sequence: str) -> float:
        """Probability of the last symbol after the others, by the number of contexts."""
        lower = shared(sequence[1:]) if len(sequence) > 1 else 1 / letters
        context = sequence[:-1]
        if not total[context]:
            return lower
        return (max(follows[sequence] - discount, 0) + discount * kinds[context] * lower) / total[context]

    size, types = (Counter(), Counter()), (Counter(), Counter())
    for sequence, pair in counts.items():
        for label, n in enumerate(pair):
            size[label][sequence[:-1]] += n
            types[label][sequence[:-1]] += n > 0

    def backoff(label: int, context: str) -> float:
        return (discount * types[label][context] + prior) / (size[label][context] + prior)

    def chance(label: int, sequence: str) -> float:
        context = sequence[:-1]
        own = max(counts[sequence][label] - discount, 0) / (size[label][context] + prior)
        return own + backoff(label, context) * shared(sequence[1:])

    contexts = {s[:-1] for s in counts}
    return (
        {s: math.log(chance(0, s) / chance(1, s)) for s in counts},
        {c: math.log(backoff(0, c) / backoff(1, c)) for c in contexts},
    )
