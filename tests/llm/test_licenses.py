"""License scans of the templates themselves and of changed notices."""

from __future__ import annotations

import re

from arrivals_mart.llm.license_texts import TEMPLATES
from arrivals_mart.llm.licenses import SHORT, TemplateIndex


def common_words(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence, from the full table."""
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        above = row
    return above[-1]


def test_each_license_is_told_from_its_relatives():
    index = TemplateIndex(TEMPLATES)
    for name, text in TEMPLATES.items():
        assert [(f[0], f[1]) for f in index.scan(f"Zq zq. {text} Zq zq.", 0.8)] == [(name, 1.0)]
    assert {"GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "BSD-2-Clause", "BSD-3-Clause"} <= set(TEMPLATES)


def test_notices_are_found_with_any_one_word_changed_or_left_out():
    index = TemplateIndex(TEMPLATES)
    words = {n: re.findall(r"[^\W_]+", t.lower()) for n, t in TEMPLATES.items()}
    short = {n: w for n, w in words.items() if len(w) <= SHORT}
    naming = {n: set(re.findall(r"[^\W_]+", n.lower())) & set(w) for n, w in short.items()}
    for notice in short.values():
        for i in range(len(notice)):
            for put in ([], ["zq"]):
                text = [*notice[:i], *put, *notice[i + 1 :]]
                fits = [(m, m / len(w)) for n, w in short.items() if naming[n] <= set(text) and (m := common_words(text, w)) >= 0.8 * len(w)]
                found = index.scan(" ".join(["zq"] * 9 + text + ["zq"] * 9), 0.8)
                assert [(f[4], f[1]) for f in found] == ([max(fits)] if fits else []), text
    assert [f[0] for f in index.scan("Released under MIT License. Licensed under the MIT License.", 0.8)] == ["MIT notice"] * 2
    assert index.scan("Released under the Zq License.", 0.8) == []


def test_a_license_is_found_whole_with_words_put_in_near_its_start():
    index = TemplateIndex(TEMPLATES)
    text = TEMPLATES["MIT"]
    for put_in in range(1, 13):
        for after in (1, 3, 6, 12, 30):
            words = text.split()
            changed = " ".join([*words[:after], *["zq"] * put_in, *words[after:]])
            for before in ("", "Of the zq, to the zq and the zq. " * 3):
                place = [(f[0], f[1], f[2], f[3]) for f in index.scan(f"{before}{changed} Zq.", 0.8)]
                assert place == [("MIT", 1.0, len(before), len(before) + len(changed.rstrip(".")))], (put_in, after)
