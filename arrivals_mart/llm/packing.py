"""Packing of tokenized documents into training sequences of bounded length.

First-fit decreasing, run on its own in each randomised group of documents. A tournament tree over
the free room of a group's sequences finds the first one that a piece fits into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.token_ids import encoder

GROUP_IDS = 1 << 21
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size (1 to `capacity`): the number of its bin, and where it starts there."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[i]: the most free room in any bin below node i
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], starts[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, starts


def place(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Places for documents of these lengths: rows of (document, start, length, sequence, offset).

    Long documents are cut at multiples of `capacity`. What a sequence lacks at the end is padding;
    one that stays under three quarters full is cut into lengths that are powers of two, which
    need none.
    """
    whole, rest = np.divmod(lengths, capacity)
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), int)], 1)
    short = np.flatnonzero(rest)
    bins, starts = first_fit_decreasing(rest[short], capacity)
    cut = np.stack([short, lengths[short] - rest[short], rest[short], len(doc) + bins, starts], 1)
    fill = np.bincount(bins, rest[short], minlength=1).astype(int)
    loose = np.isin(bins, np.flatnonzero(4 * fill < 3 * capacity))
    rows, following = [full, cut[~loose]], len(doc) + len(fill)
    for b in np.unique(bins[loose]):
        pieces = cut[bins == b]
        pieces = pieces[np.argsort(pieces[:, 4])].tolist()
        for bit in range(int(fill[b]).bit_length() - 1, -1, -1):
            if fill[b] >> bit & 1:
                offset = 0
                while offset < 1 << bit:
                    d, start, length, _, _ = pieces[0]
                    now = min(length, (1 << bit) - offset)
                    rows.append(np.array([[d, start, now, following, offset]]))
                    pieces[0] = [d, start + now, length - now, 0, 0]
                    if now == length:
                        pieces.pop(0)
                    offset += now
                following += 1
    return np.concatenate(rows)


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the ids of all texts, each text's followed by `end_id`, into sequences.

    Returns one row per piece of a document: doc_id, start (its document's ids before it), length,
    doc_tokens (ids of the whole document), sequence_id, offset (its place in the sequence) and ids
    (little-endian unsigned 32-bit). Documents are dealt to groups by a hash of the whole row's id
    and text; a group ends at about `GROUP_IDS` ids, so that memory is bounded however many rows
    share a hash. A null text is an empty one and takes one id. Rows without a doc_id, and
    repeated rows, are packed like others. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        following = TaskContext.get().partitionId() << 40
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal following, held, size
            doc_ids = [d for ids, _, _ in held for d in ids]
            lengths = np.concatenate([n for _, n, _ in held])
            data = np.concatenate([ids for _, _, ids in held]).astype("<u4").tobytes()
            begin = np.cumsum(lengths) - lengths
            doc, start, length, sequence, offset = place(lengths, sequence_length).T
            first = 4 * (begin[doc] + start)
            columns = [
                pa.array([doc_ids[d] for d in doc.tolist()], pa.int64()),
                *(pa.array(x.astype(np.int64)) for x in (start, length, lengths[doc], sequence + following, offset)),
                pa.array([data[a:b] for a, b in zip(first.tolist(), (first + 4 * length).tolist(), strict=True)], pa.binary()),
            ]
            following += int(sequence.max()) + 1
            held, size = [], 0
            yield from pa.Table.from_arrays(columns, schema=_PIECES).to_batches(max_chunksize=4096)

        for batch in batches:
            texts = batch.column("text").to_pylist()
            if not texts:
                continue
            ids, starts = encoder(tokenizer_json).encode(texts)
            ids = np.insert(ids, starts[1:], end_id)
            held.append((batch.column("doc_id").to_pylist(), np.diff(starts) + 1, ids))
            size += len(ids)
            if size >= GROUP_IDS:
                yield from close()
        if held:
            yield from close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        rows.withColumn("deal", F.xxhash64("doc_id", "text"))
        .repartition("deal")
        .sortWithinPartitions("deal", "doc_id")
        .drop("deal")
        .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, "
                    "sequence_id long, offset long, ids binary")
    )
