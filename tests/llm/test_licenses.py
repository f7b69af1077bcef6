"""License notices by name, notice and identifier, and texts that only look like them."""

from __future__ import annotations

import random
import re

import pytest

from spikewatch.llm import licenses

# Made-up sentences around real license names.
CASES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the MIT license": ["MIT"],
    "This project is licensed under the terms of the MIT license.": ["MIT"],
    "Released under the Apache License.": [],
    "Released under the BSD License.": [],
    "Released under the GPL License.": [],
    "Released under the new License.": [],
    "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
    "Released under the BSD 2-Clause License.": ["BSD-2-Clause"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
    "Licensed under CC BY 3.0.": [],
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
    "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
    "This work is not licensed under the GNU General Public License, version 3.": [],
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    "SPDX-License-Identifier: Unknown-1.0": [],
    "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.": ["GPL-2.0"],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1"],
    "Ask for a driving license under the bridge, it is the public work of the version.": [],
}


def found(text: str) -> list[str]:
    return [name for block in licenses.candidate_blocks(text) for name, *_ in licenses.identify(text, block)]


@pytest.mark.parametrize("text", CASES)
def test_names_must_match_exactly(text):
    assert found(text) == CASES[text]
    assert found(f"some words before. {text} And some after it, for the reader.") == CASES[text]


def test_every_known_wording_is_found():
    for name, wording, _ in licenses.WORDINGS:
        assert found(wording) == [name], wording


def test_notices_in_long_texts_equal_a_search_for_each_wording():
    rnd = random.Random(2)
    short = [(name, wording) for name, wording, words in licenses.WORDINGS if len(words) <= licenses.SHORT]
    for _ in range(40):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            parts.append(" ".join("".join(rnd.choices("aeiorstln", k=rnd.randint(2, 8))) for _ in range(rnd.randint(15, 80))))
            parts.append(rnd.choice(short)[1])
        text = "\n".join(parts)
        places = [(m.start(), name) for name, wording in short for m in re.finditer(re.escape(wording) + r"(?![\w-])", text)]
        assert found(text) == [name for _, name in sorted(places)]
