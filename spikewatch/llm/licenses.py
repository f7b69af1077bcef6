"""Find license notices in documents by conditional compression and exact wording.

Words around every cue of a license are compared with all license templates,
across line breaks and within long lines.  Each stretch of words close to a
template is compressed alone and again with the template as a raw zstandard
dictionary: the more of the template it repeats, the smaller it gets.  The
stretches are ranked by the bytes saved, and the winners are confirmed by their exact
differences in wording.  A short notice may only differ in words that say nothing about the
license, a long one in no word that names a license and in no number.
All confirmed notices that share no words are returned, so a text under two
licenses has both.
"""

from __future__ import annotations

import difflib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.common import Memo

# Names of common licenses, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

# Sentences of the licenses and of their standard notices.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
} | {
    f"{short}-{version}": [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    ]
    for short, name, versions in (
        ("GPL", "General Public License", "2 3"), ("LGPL", "Lesser General Public License", "2.1 3"), ("AGPL", "Affero General Public License", "3"),
    )
    for version in versions.split()
}

# Words that a short notice may have, lack or exchange.
HARMLESS = set(
    "a all an and are available code content contents data dataset distributed file files is it its library licence licensed license made material of or package "
    "program project provided published released repository software source terms text the these this to under use v version website work works".split()
)
DENIALS = {"not", "never", "isn", "aren", "cannot", "neither"}
CUES = ("licen", "copyright", "permission", "redistribut", "creative")
CUE = re.compile(r"licen|copyright|permission|redistribut|creative\s+commons", re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
MIN_REDUCTION = 0.25
MAX_CHANGED = 0.2
# Notices of up to this many words are short.
SHORT = 12


def _wordings() -> list[tuple[str, str, list[str]]]:
    """Every wording as (license, wording, its words)."""
    starts = ("Licensed under the", "Licensed under the terms of the")
    made = [(name, f"{start} {title}.") for name, titles in NAMES.items() for title in titles for start in starts]
    made += [(name, f"SPDX-License-Identifier: {name}{rest}") for name in NAMES for rest in ("", *(["-only", "-or-later"] if "GPL" in name else []))]
    made += [(name.removesuffix(".0") if "GPL" in name else name, notice) for name, notices in NOTICES.items() for notice in notices]
    full = {name.removesuffix(".0"): name for name in NAMES}
    return [(full.get(name, name), wording, WORD.findall(wording.lower())) for name, wording in made]


WORDINGS = _wordings()
NUMBERS = {word: number for number, word in enumerate(sorted({w for *_, words in WORDINGS for w in words}))}
# Words that tell licenses apart, wherever they stand.
NAMING = {w for titles in NAMES.values() for t in titles for w in WORD.findall(t.lower())} - HARMLESS - {"by", "general", "public", "international", "new", "simplified"}
# The longest notice that may still be confirmed, in words.
REACH = int(max(len(words) for *_, words in WORDINGS) * (1 + MAX_CHANGED)) + 1


def allowed_changes(want: list[str]) -> int:
    """Words of a wording that a candidate may change at most."""
    return int(MAX_CHANGED * len(want)) if len(want) > SHORT else min(3, len(want) // 2 - 1)


def candidate_blocks(text: str) -> list[list[tuple[str, int, int]]]:
    """Words around the cues of a text, each with its start and stop; blocks that touch are one."""
    low = text.lower()
    if not any(cue in low for cue in CUES):
        return []
    cues = [m.start() for m in CUE.finditer(text)]
    if not cues:
        return []
    words = [(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text)]
    at = np.searchsorted([w[1] for w in words], cues, side="right") - 1
    found: list[list[int]] = []
    for start, stop in zip((at - REACH).clip(0).tolist(), (at + REACH + 1).tolist(), strict=True):
        if found and start <= found[-1][1]:
            found[-1][1] = stop
        else:
            found.append([start, stop])
    return [words[a:b] for a, b in found]


def alignments(have: np.ndarray, want: list[str]) -> list[tuple[int, int, int]]:
    """(changed words, start, stop) of the stretches of ``have`` that change few words of a wording.

    ``have`` are numbers of words.  For every stop the start with the fewest changes is taken.
    """
    n = len(have)
    unit = n + 1
    steps = np.arange(unit) * unit
    # Changes times ``unit``, plus the distance of the start from the end, so that the shortest of equals wins.
    costs = n - np.arange(unit)
    for word in want:
        new = costs + unit
        new[1:] = np.minimum(new[1:], costs[:-1] + unit * (have != NUMBERS[word]))
        costs = np.minimum.accumulate(new - steps) + steps
    stops = np.flatnonzero(costs // unit <= allowed_changes(want))
    return [(int(costs[i] // unit), int(n - costs[i] % unit), int(i)) for i in stops]


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[str, zstandard.ZstdCompressor]]:
    plain = {"level": 19, "write_content_size": False, "write_checksum": False}
    made = {}
    for _, wording, _ in WORDINGS:
        raw = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made[wording] = zstandard.ZstdCompressor(dict_data=raw, write_dict_id=False, **plain)
    return zstandard.ZstdCompressor(**plain), made


def differences(have: list[str], want: list[str]) -> list[tuple[list[str], list[str]]]:
    """What a notice changes in a wording: the words it lacks and those it has instead."""
    steps = difflib.SequenceMatcher(None, want, have, autojunk=False).get_opcodes()
    return [(want[a:b], have[c:d]) for step, a, b, c, d in steps if step != "equal"]


def confirm(pair: tuple[str, str]) -> tuple[int, float, str] | None:
    """(bytes saved, size reduction, differences in wording) of a notice and a wording; None if they don't agree."""
    notice, wording = pair
    have, want = WORD.findall(notice.lower()), WORD.findall(wording.lower())
    changes = differences(have, want)
    changed = {word for change in changes for side in change for word in side}
    if len(want) <= SHORT:
        if not changed <= HARMLESS:
            return None
    elif any(word in NAMING or word[0].isdigit() for word in changed):
        return None
    alone, templates = _compressors()
    data = notice.encode()
    before, after = len(alone.compress(data)), len(templates[wording].compress(data))
    told = "; ".join(f"{' '.join(lacks) or '-'} > {' '.join(has) or '-'}" for lacks, has in changes)
    return (before - after, 1 - after / before, told) if after <= (1 - MIN_REDUCTION) * before else None


def denied(words: list[str], start: int, stop: int, want: list[str]) -> bool:
    """Whether a notice says that the license does not apply."""
    said = sum(word in DENIALS for word in words[max(0, start - 3) : stop])
    return said > sum(word in DENIALS for word in want)


def identify(text: str, block: list[tuple[str, int, int]], check=confirm) -> list[tuple[str, float, str]]:
    """(license, size reduction, differences in wording) of all notices in a block of words, in order.

    Where notices share words, the one that saves the most bytes counts.
    """
    words = [w[0] for w in block]
    have, present = np.array([NUMBERS.get(w, -1) for w in words]), set(words)
    found = []
    for name, wording, want in WORDINGS:
        if sum(w not in present for w in want) > allowed_changes(want):
            continue
        # Of stretches that overlap, only the closest to this wording is a candidate.
        taken = np.zeros(len(block), bool)
        for _, length, start, stop in sorted((changed, start - stop, start, stop) for changed, start, stop in alignments(have, want)):
            if taken[start:stop].any() or not length:
                continue
            taken[start:stop] = True
            told = check((" ".join(text[block[start][1] : block[stop - 1][2]].split()), wording))
            if told and not denied(words, start, stop, want):
                found.append((-told[0], start, stop, name, *told[1:]))
    taken = np.zeros(len(block), bool)
    confirmed = []
    for _, start, stop, *told in sorted(found):
        if not taken[start:stop].any():
            taken[start:stop] = True
            confirmed.append((start, *told))
    return [x[1:] for x in sorted(confirmed)]


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_blocks`` (candidates) and ``licenses`` for every document.

    ``licenses`` lists each confirmed notice in the order of the text, with
    its SPDX ``name``, the size ``reduction`` and the ``differences`` in
    wording.  Null and empty texts and texts without notices have an empty
    list; repeated rows keep their number; further columns are not read.
    Nothing is shuffled.
    """
    memo: list[Memo] = []
    notice = pa.struct([("name", pa.string()), ("reduction", pa.float64()), ("differences", pa.string())])

    @F.arrow_udf("struct<n_blocks: long, licenses: array<struct<name: string, reduction: double, differences: string>>>")
    def scan(texts: pa.Array) -> pa.Array:
        if not memo:
            memo.append(Memo(confirm, 20_000))
        sizes, found = [], []
        for value in texts:
            body = value.as_py() or ""
            blocks = candidate_blocks(body)
            sizes.append(len(blocks))
            notices = [x for block in blocks for x in identify(body, block, memo[0].__getitem__)]
            found.append([dict(zip(("name", "reduction", "differences"), x, strict=True)) for x in notices])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(notice))], ["n_blocks", "licenses"])

    return df.select(key, scan(F.col(text)).alias("found")).select(key, "found.*")
