"""Near-duplicates by SimHash fingerprints, found through Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in at most four bits,
then either one segment is equal in both, or two segments differ in exactly one bit each.

- Equal segments are keys as they stand.
- For the rest, each segment is decoded with the binary Golay code, a perfect code: every 23-bit
  word is within 3 bits of one codeword, its home. A word's near codewords are those within 4
  bits: its home and, if that is 3 bits away, five more. The home of one word is therefore near
  every word that differs from it in one bit. One flipped bit also changes a segment's parity, so
  the even word gives all its near codewords as keys and the odd word its home alone.

Fingerprints that share a key are compared, and links at more than the allowed distance go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.components import connected_components
from arrivals_mart.workspace import checkpoint_root

SEED = 42
MOST_BITS = 4
BLOCK = 20_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
_GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words.

    A-Z is lower-cased and words are split at ASCII white space. A bit is 1 if it is set in over
    half of the shingles' XXH64 hashes; repeated shingles count each time. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    k = min(words_per_shingle, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - k]]
    digest, seed = xxhash.xxh64_digest, SEED
    hashes = b"".join([digest(joined[a : b - 1], seed) for a, b in zip(starts, ends[k - 1 :], strict=True)])
    set_in, step = np.zeros(64, np.int64), 8 << 16
    for at in range(0, len(hashes), step):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + step], np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(starts)).tobytes(), "big", signed=True)


def _near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and per remainder the error patterns of up to 4 bits (-1: none)."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GOLAY_POLYNOMIAL << (bit - 11)
        return word

    upper = np.array([remainder(high << 11) for high in range(1 << 12)])
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(MOST_BITS + 1):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)].append(pattern)
    return upper, np.array([e + [-1] * (6 - len(e)) for e in errors])


def _keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For unsigned fingerprints: the row numbers and the keys that each gives."""
    upper, errors = tables
    rows, keys, near, odd = [], [], [], []
    for n, (first, length) in enumerate(_SEGMENTS):
        segment = ((prints >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64)
        rows.append(np.arange(len(prints)))
        keys.append(segment | n << 28)
        parity = np.bitwise_count(segment) & 1
        pattern = errors[upper[segment >> 11] ^ (segment & 2047)]
        # The first pattern is the lightest: it leads home.
        use = (pattern >= 0) & ((parity == 0)[:, None] | (np.arange(6) == 0))
        near.append(np.where(use, (segment[:, None] ^ pattern) >> 11, -1))
        odd.append(parity)
    for n, (i, j) in enumerate(combinations(range(3), 2), start=3):
        # Both parities change, so whether they are equal doesn't.
        unequal = (odd[i] ^ odd[j]).astype(np.int64)
        pair = near[i][:, :, None] << 12 | near[j][:, None, :]
        row, a, b = np.nonzero((near[i][:, :, None] >= 0) & (near[j][:, None, :] >= 0))
        rows.append(row)
        keys.append(pair[row, a, b] | unequal[row] << 24 | n << 28)
    return np.concatenate(rows), np.concatenate(keys)


def _link_bucket(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what is within `most` bits in one bucket: at most one per fingerprint."""
    links, left = [], np.arange(len(prints))
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            now = front.pop()
            close = np.bitwise_count(prints[left] ^ prints[now]) <= most
            links += [(now, other) for other in left[close]]
            front += left[close].tolist()
            left = left[~close]
    return links


def _links(most: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; what may go on in the next batch waits for it."""

        def linked(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            begin = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]).any(axis=1)])
            size = np.diff(np.r_[begin, len(prints)])
            pairs = [np.zeros((0, 2), np.int64)]
            for n in range(2, 9):  # small buckets, all of one size at once
                at = begin[size == n]
                for i, j in combinations(range(n), 2):
                    close = at[np.bitwise_count(prints[at + i] ^ prints[at + j]) <= most]
                    pairs.append(np.stack([close + i, close + j], 1))
            for b, n in zip(begin[size > 8], size[size > 8], strict=True):
                pairs.append(b + np.array(_link_bucket(prints[b : b + n], most), np.int64).reshape(-1, 2))
            found = prints.view(np.int64)[np.concatenate(pairs)]
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held.append((np.stack(columns[:2], 1), columns[2].view(np.uint64)))
            if (held[0][0][0] == held[-1][0][-1]).all():
                continue  # one bucket so far
            bucket, prints = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.flatnonzero((bucket != bucket[-1]).any(axis=1))[-1]) + 1
            yield linked(bucket[:last], prints[:last])
            held = [(bucket[last:], prints[last:])]
        if held:
            yield linked(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return link


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `most_bits` of each other.

    `prints` has distinct values in its one column `print`. A bucket of fingerprints with one key
    gives at most one link for each of them, not all pairs. A bucket of over `block` fingerprints
    is dealt to blocks, and each pair of blocks is linked on its own, so no task holds more than
    two blocks at once and no link is lost.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    tables = _near_codewords()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, found = _keys(part.view(np.uint64), tables)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], ["key", "print"])

    keyed = prints.mapInArrow(keys, "key long, print long")
    large = keyed.groupBy("key").count().where(F.col("count") > block)
    large = large.select("key", F.ceil(F.col("count") / (block / 2)).cast("int").alias("blocks")).checkpoint()
    if large.isEmpty():
        dealt = keyed.withColumn("pair", F.lit(0).cast("bigint"))
    else:
        own = F.pmod(F.xxhash64("print"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
        dealt = keyed.join(large, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
        dealt = dealt.withColumn("pair", F.least("own", "other") * (1 << 31) + F.greatest("own", "other"))
    spread = dealt.select("key", "pair", "print").repartition("key", "pair").sortWithinPartitions("key", "pair")
    return spread.mapInArrow(_links(most_bits), "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that it reaches through links.

    Returns one row per row of `docs`: doc_id, fingerprint (signed 64-bit) and component_id.
    Fingerprints at `most_bits` or fewer differing bits are linked; equal ones always are. Null
    and empty texts have fingerprint zero and are linked like any other. A row without a doc_id
    links others but names no component: where no row of a component has one, component_id is
    null. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    marked = docs.select(F.col("doc_id").cast("bigint"), prints(F.col("text").cast("string")).alias("fingerprint"))
    marked = marked.checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = link_fingerprints(nodes.select(F.col("fingerprint").alias("print")), most_bits)
    groups = connected_components(links, "a", "b")
    known = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("component"), "first_id"
    )
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(names, "component").select("print", "component_id").checkpoint()
    return marked.join(named, marked.fingerprint == named.print).select("doc_id", "fingerprint", "component_id")
