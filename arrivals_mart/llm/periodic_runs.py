"""Periodic runs: passages of a text that repeat one sequence of words at least four times over.

A run of period p holds a stretch of words equal to the words p places on. Every stretch long enough
crosses a grid of step 3p, so one look per grid point finds it; over all periods that is n log n looks
for n words. From an equal pair the stretch is followed both ways by longest common extensions (LCE).

The LCE structure sorts only the suffixes at a difference cover, 5 places of every 21. Any two places
reach two such suffixes within 20 words, which are compared one by one; a range minimum over the sorted
suffixes' common lengths gives the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CYCLE = 21
COVER = np.array([0, 1, 4, 14, 16])  # each difference modulo 21 lies between two of these
_SLOT = np.full(CYCLE, -1)
_SLOT[COVER] = np.arange(len(COVER))
# _SHIFT[a, b]: the least step that takes places a and b (modulo 21) into the cover together.
_SHIFT = np.array(
    [[next(t for t in range(CYCLE) if _SLOT[(a + t) % CYCLE] >= 0 <= _SLOT[(b + t) % CYCLE]) for b in range(CYCLE)]
     for a in range(CYCLE)]
)

LEAST_WORDS, LEAST_REPEATS = 6, 4
# Texts are searched in lots of about this many words, which bounds memory; a longer text is a lot of its own.
LOT_WORDS = 500_000
_PAIRS = 500_000
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def _dense(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Ranks from 1, in `order`; `new` marks where a rank differs from the one before."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    return rank


class CommonExtensions:
    """Longest common extensions between places of a row of positive word codes whose last code is unique."""

    def __init__(self, words: np.ndarray):
        self._words = np.concatenate([words, np.zeros(2 * CYCLE, words.dtype)]).astype(np.int64)
        at = (np.arange(0, len(words), CYCLE)[:, None] + COVER).ravel()
        at = at[at < len(words)]
        width = len(COVER)
        rank = self._rank_by_first_words(at)
        levels = [rank]  # levels[k]: ranks by the first 21 * 2^k words
        while rank.max() < len(at):
            ahead = np.zeros_like(rank)
            step = width << (len(levels) - 1)
            ahead[:-step] = rank[step:]
            key = rank * (len(at) + 1) + ahead
            order = np.argsort(key)
            key = key[order]
            rank = _dense(order, key[1:] != key[:-1])
            levels.append(rank)
        self._rank = rank - 1
        order = np.argsort(rank)
        a, b = order[:-1], order[1:]
        cycles = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels) - 1)):
            same = levels[k][a + width * cycles] == levels[k][b + width * cycles]
            cycles += same.astype(np.int64) << k
        a, b = at[a + width * cycles], at[b + width * cycles]
        common = CYCLE * cycles + self._compare(a, b, np.full(len(a), CYCLE))
        self._least = [common]  # _least[k][i]: the least of common[i : i + 2^k]
        while 2 << (len(self._least) - 1) <= len(common):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _rank_by_first_words(self, at: np.ndarray) -> np.ndarray:
        """Ranks of the sampled suffixes by their first 21 words, several words to one key."""
        bits = int(self._words.max()).bit_length()
        per_key = max(1, 63 // bits)
        keys = []
        for first in range(0, CYCLE, per_key):
            key = np.zeros(len(at), np.int64)
            for place in range(first, min(first + per_key, CYCLE)):
                key = key << bits | self._words[at + place]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(at) - 1, bool)
        for key in keys:
            key = key[order]
            new |= key[1:] != key[:-1]
        return _dense(order, new)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from places `a` and `b` on, one by one, up to `most` (at most 21)."""
        common = np.zeros(len(a), np.int64)
        live = np.flatnonzero(most > 0)
        for place in range(CYCLE):
            live = live[self._words[a[live] + place] == self._words[b[live] + place]]
            if not len(live):
                break
            common[live] = place + 1
            live = live[most[live] > place + 1]
        return common

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from places `a` and `b` (never the same place) on."""
        near = _SHIFT[a % CYCLE, b % CYCLE]
        common = self._compare(a, b, near)
        far = np.flatnonzero(common == near)
        a, b = a[far] + near[far], b[far] + near[far]
        a = self._rank[a // CYCLE * len(COVER) + _SLOT[a % CYCLE]]
        b = self._rank[b // CYCLE * len(COVER) + _SLOT[b % CYCLE]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            i = np.flatnonzero(level == k)
            least = self._least[k]
            common[far[i]] += np.minimum(least[low[i]], least[high[i] - (1 << int(k))])
        return common


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of several texts: rows of (text, start, length, period), in that order.

    `words` holds the texts' word codes (from 1) one after another, the longest text first.
    """
    n = len(lengths)
    if not n or lengths[0] < LEAST_WORDS:
        return np.zeros((0, 4), np.int64)
    ends = np.cumsum(lengths)
    # A code of its own stands before, between and after the texts, so that no stretch leaves its text.
    row = np.insert(words, np.concatenate([[0], ends]), words.max() + 1 + np.arange(n + 1))
    first = np.concatenate([[1], ends + np.arange(2, n + 2)])  # where each text starts in `row`
    forward, backward = CommonExtensions(row), CommonExtensions(row[::-1])
    found = []

    def follow(at: list[np.ndarray], periods: list[int]) -> None:
        period = np.repeat(periods, list(map(len, at)))
        place = np.concatenate(at)
        before = backward.between(len(row) - place, len(row) - place - period)
        length = before + forward.between(place, place + period) + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([(place - before)[long], length[long], period[long]], 1))

    at, periods, held = [], [], 0
    for period in range(1, int(lengths[0]) // LEAST_REPEATS + 1):
        texts = np.searchsorted(-lengths, -max(LEAST_WORDS, LEAST_REPEATS * period), side="right")
        end, step = first[texts], (LEAST_REPEATS - 1) * period
        equal = np.flatnonzero(row[: end - period : step] == row[period:end:step]) * step
        if len(equal):
            at.append(equal)
            periods.append(period)
            held += len(equal)
            if held >= _PAIRS:
                follow(at, periods)
                at, periods, held = [], [], 0
    if held:
        follow(at, periods)
    if not found:
        return np.zeros((0, 4), np.int64)
    start, length, period = np.concatenate(found).T
    # A run shows at multiples of its period too, and at several grid points: the least period is its own.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    own = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    start, length, period = start[own], length[own], period[own]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = np.searchsorted(first, start, side="right") - 1
    return np.stack([text, start - first[text], length, period], 1)


def _search(doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """The result rows of one lot of texts, given as their words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    texts, doc_ids = [texts[i] for i in order], [doc_ids[i] for i in order]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    coded = pa.array(itertools.chain.from_iterable(texts), pa.binary()).dictionary_encode()
    runs = runs_of(coded.indices.to_numpy().astype(np.int64) + 1, lengths)
    text, start, length, period = runs.T
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    for i in np.unique(text).tolist():
        edge = np.zeros(len(texts[i]) + 1, np.int64)
        mine = slice(offsets[i], offsets[i + 1])
        np.add.at(edge, start[mine] + period[mine], 1)
        np.add.at(edge, start[mine] + length[mine], -1)
        texts[i] = list(itertools.compress(texts[i], (np.cumsum(edge) == 0).tolist()))
    fields = [pa.array(x) for x in (start, length, period)]
    nested = pa.StructArray.from_arrays(fields, fields=list(_RESULT.field("runs").type.value_type))
    columns = [
        pa.array(doc_ids, pa.int64()),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nested, type=_RESULT.field("runs").type),
        pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_RESULT)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with every run cut down to its first period.

    Words are what ASCII white space separates. A run is a stretch of words with smallest period p, of at
    least 4p and at least 6 words, that no neighbouring word extends. Returns one row per row of `docs`:
    doc_id, runs (start, length and period in words, by start, then period) and collapsed (the kept words
    joined by single spaces). Words that any run holds after its first p words are left out. A null text is
    an empty one, without runs. Repeated rows, shared ids and rows without a doc_id are searched like
    others. Other columns are ignored. Memory holds one lot of texts, or one long text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = text.as_py().split()
                if texts and held + len(words) > LOT_WORDS:
                    yield _search(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
                doc_ids.append(doc_id)
                texts.append(words)
                held += len(words)
        if texts:
            yield _search(doc_ids, texts)

    # As bytes, split() cuts at ASCII white space only.
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
