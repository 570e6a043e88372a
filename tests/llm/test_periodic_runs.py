"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np

from arrivals_mart.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    draw = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 6)):
            words = draw.choices(range(1, draw.choice([2, 3, 4, 12])), k=draw.randint(0, 90))
            if len(words) > 8 and draw.random() < 0.6:
                first, period = draw.randrange(len(words)), draw.randint(1, 9)
                for i in range(first, len(words)):
                    words[i] = words[first + (i - first) % period]
            texts.append(words)
        texts.sort(key=len, reverse=True)
        runs = periodic_runs.runs_of(np.array(sum(texts, []), np.int64), np.array(list(map(len, texts))))
        assert list(map(tuple, runs.tolist())) == [(i, *run) for i, words in enumerate(texts) for run in plain_runs(words)]


def test_common_extensions_of_long_repeats():
    words = np.array([*([3, 1, 4, 1, 5] * 60), 9, *([3, 1, 4, 1, 5] * 60), 10])
    places = np.random.default_rng(2).integers(0, len(words), (500, 2))
    places = places[places[:, 0] != places[:, 1]]
    common = periodic_runs.CommonExtensions(words).between(*places.T)
    for (a, b), n in zip(places.tolist(), common.tolist(), strict=True):
        assert words[a : a + n].tolist() == words[b : b + n].tolist()
        assert max(a, b) + n == len(words) or words[a + n] != words[b + n]


def test_odd_documents(spark, odd_docs, no_docs):
    expected = []
    for row in odd_docs.collect():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", row.text or "") if w]
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((row.doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, list(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_periodic_runs(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(collapsed == "a b c" for _, _, collapsed in found) == 2
    assert periodic_runs.find_periodic_runs(no_docs).count() == 0
