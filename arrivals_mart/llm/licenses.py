"""License scans: which license texts a document holds, how much of them, and where.

Templates are cut into overlapping runs of words. Winnowing keeps the smallest hash of each window
of runs in an inverted index. A document's runs are looked up there; hits with the same shift
between document and template mark a candidate, which a banded alignment of the two word sequences
then confirms and measures. The index grows with the templates, never with the documents.

Notices of a few words are indexed by every pair of words. One changed word would often make another
license of them, so the words that a notice shares with its template's name must all be there.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.license_texts import TEMPLATES

RUN = 3
WINDOW = 4
BAND = 16
#: Templates of at most so many words are notices.
SHORT = 16
_WORD = re.compile(r"[^\W_]+")
# Lower-cases ASCII letters and turns all other signs but digits into spaces.
_ASCII_WORDS = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}
_SPANS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("license", pa.string()),
        ("coverage", pa.float64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("matched_words", pa.int64()),
    ]
)


def align(words: np.ndarray, template: np.ndarray, band: int = BAND) -> tuple[int, int, int, int]:
    """The longest common subsequence of two word sequences that start side by side.

    Only pairs at most `band` places off the diagonal count. Returns the number of matched words, the first
    and last matched place in `words`, and the gaps in between.
    """
    width = 2 * band + 1
    best = np.zeros((len(words) + 1, width + 1), np.int32)  # column j stands for template place i + j - band
    for i, word in enumerate(words):
        row, above = best[i + 1], best[i]
        for j in range(width):
            at = i + j - band
            if not 0 <= at < len(template):
                row[j] = max(above[j + 1], row[j - 1] if j else 0)
            elif template[at] == word:
                row[j] = above[j] + 1
            else:
                row[j] = max(above[j + 1], row[j - 1] if j else 0)
    i, j = len(words), int(np.argmax(best[-1, :width]))
    matched, places = int(best[i, j]), []
    while i > 0 and best[i, j] > 0:
        at = i - 1 + j - band
        if 0 <= at < len(template) and template[at] == words[i - 1] and best[i, j] == best[i - 1, j] + 1:
            places.append(i - 1)
            i -= 1
        elif best[i - 1, j + 1] == best[i, j]:
            i, j = i - 1, j + 1
        else:
            j -= 1
    if not places:
        return 0, 0, 0, 0
    return matched, places[-1], places[0], places[0] - places[-1] + 1 - matched


class TemplateIndex:
    """The templates' words as numbers, and the winnowed runs of each."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        split = [[w.lower() for w in _WORD.findall(t)] for t in templates.values()]
        self.numbers = {w: n for n, w in enumerate(sorted({w for t in split for w in t}), start=1)}
        self.templates = [np.array([self.numbers[w] for w in t], np.int64) for t in split]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.naming = [
            {self.numbers[w] for w in _WORD.findall(name.lower()) if w in t} for name, t in zip(self.names, split, strict=True)
        ]
        for n, words in enumerate(self.templates):
            if len(words) <= SHORT:
                for i, pair in enumerate(self.runs(words, 2).tolist()):
                    self.pairs[pair].append((n, i))
                continue
            runs = self.runs(words).tolist()
            order = [zlib.crc32(str(r).encode()) for r in runs]
            kept = {min(range(i, min(i + WINDOW, len(runs))), key=order.__getitem__) for i in range(max(1, len(runs) - WINDOW + 1))}
            for i in kept if runs else ():
                self.places[runs[i]].append((n, i))
        self.keys = np.array(sorted(self.places), np.int64)
        self.pair_keys = np.array(sorted(self.pairs), np.int64)

    def runs(self, words: np.ndarray, size: int = RUN) -> np.ndarray:
        """A number for each run of `size` words."""
        if len(words) < size:
            return np.zeros(0, np.int64)
        base, total = len(self.numbers) + 1, 0
        for i in range(size):
            total = total * base + words[i : len(words) - size + 1 + i]
        return total

    def notices(self, words: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
        """(template, matched words, first place, last place) of each confirmed notice."""
        pairs = self.runs(words, 2)
        hits = np.flatnonzero(np.isin(pairs, self.pair_keys))
        if not len(hits):
            return []
        known, starts = set(words.tolist()), defaultdict(set)
        able = [self.naming[n] <= known for n in range(len(self.templates))]
        for at in hits.tolist():
            for n, place in self.pairs[int(pairs[at])]:
                if able[n]:
                    starts[n].add(at - place)
        found = []
        for n, shifts in starts.items():
            template = self.templates[n]
            slack, done = max(2, len(template) // 4), -len(words) - SHORT
            for start in sorted(shifts):
                if start <= done:
                    continue
                begin = max(0, start - slack)
                # First without room for a second notice behind this one, then with room for words put in.
                for room in (slack, BAND):
                    near = words[begin : start + len(template) + room]
                    if not self.naming[n] <= set(near.tolist()) or np.isin(template, near).sum() < least * len(template):
                        continue
                    matched, first, last, gaps = align(near, template, 2 * BAND)
                    if matched >= least * len(template) and gaps <= matched and self.naming[n] <= set(near[first : last + 1].tolist()):
                        found.append((n, matched, begin + first, begin + last))
                        done = start + slack
                        break
        return found

    def scan(self, text: str, least: float) -> list[tuple[str, float, int, int, int]]:
        """(license, coverage, first character, end, matched words) of each confirmed place, in order."""
        tokens = text.translate(_ASCII_WORDS).split() if text.isascii() else [w.lower() for w in _WORD.findall(text)]
        words = np.fromiter((self.numbers.get(t, 0) for t in tokens), np.int64, len(tokens))
        runs = self.runs(words)
        hits = np.flatnonzero(np.isin(runs, self.keys)) if len(runs) else runs
        shifts: dict[int, list[int]] = defaultdict(list)
        for at in hits.tolist():
            for n, place in self.places[int(runs[at])]:
                shifts[n].append(at - place)
        found = self.notices(words, least)
        for n, starts in shifts.items():
            template, done = self.templates[n], -1
            for start in sorted(starts):
                if start <= done:
                    continue
                done = start + BAND // 2  # nearby shifts lie in the same band
                # Words put in ahead of the first known run shift it, so the text is read from before the start.
                begin, skipped = max(0, start - BAND), max(0, -start - BAND)
                offset = template[skipped:]
                matched, first, last, gaps = align(words[begin : begin + len(offset) + 2 * BAND], offset, 2 * BAND)
                if matched >= least * len(template) and gaps <= matched:
                    found.append((n, matched, begin + first, begin + last))
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        # Of overlapping places the one with most matched words stays, then the one matched more fully.
        found.sort(key=lambda f: (-f[1], -f[1] / len(self.templates[f[0]]), f[2], f[0]))
        kept: list[tuple[int, int, int, int]] = []
        for f in found:
            if all(f[3] < k[2] or f[2] > k[3] for k in kept):
                kept.append(f)
        kept.sort(key=lambda f: f[2])
        return [(self.names[n], m / len(self.templates[n]), spans[a][0], spans[b][1], m) for n, m, a, b in kept]


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, least_coverage: float = 0.8) -> DataFrame:
    """Places in `docs` that hold at least `least_coverage` of a license text.

    Returns one row per place: doc_id, license (its name in `templates`), coverage (share of the
    template's words matched in order), start and end (characters of the text, end not included)
    and matched_words. Where places overlap, the one with the most matched words is reported.
    Null and empty texts have none; repeated rows are reported each time, and a null doc_id is
    returned as null. Other columns are ignored. Texts are scanned whole.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            rows = [(i, *f) for i, t in zip(ids, texts, strict=True) if t for f in index.scan(t, least_coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(_SPANS.names, r, strict=True)) for r in rows], _SPANS)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, end long, matched_words long"
    )
