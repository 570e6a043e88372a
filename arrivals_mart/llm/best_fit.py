"""Best-two-fit packing of tokenized documents into training sequences.

Each sequence is filled greedily, always with the largest document that still fits. If a gap is left,
the sequence's smallest document gives way to two documents that fill the gap and its place more
tightly. Sizes are small whole numbers, so the sizes still unpacked are the bits of one number: the
largest that fits, and the pairs with a given sum, take a few operations on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.token_ids import encoder

# Documents are packed in groups of about this many ids, or one document, which bounds memory.
GROUP_IDS = 1 << 22
_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)


class _Unpacked:
    """The items not packed yet, by size."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self._items: list[list[int]] = [[] for _ in range(capacity + 1)]
        for item in reversed(range(len(sizes))):
            self._items[sizes[item]].append(item)
        self._capacity = capacity
        self._sizes = sum(1 << size for size in range(1, capacity + 1) if self._items[size])
        # The same bits backwards: size s is bit capacity - s.
        self._backwards = sum(1 << capacity - size for size in range(1, capacity + 1) if self._items[size])

    def largest(self, room: int) -> int:
        """The largest size up to `room`, or 0."""
        return max(0, (self._sizes & ((2 << room) - 1)).bit_length() - 1)

    def take(self, size: int) -> int:
        item = self._items[size].pop()
        if not self._items[size]:
            self._sizes ^= 1 << size
            self._backwards ^= 1 << self._capacity - size
        return item

    def put_back(self, size: int, item: int) -> None:
        self._items[size].append(item)
        self._sizes |= 1 << size
        self._backwards |= 1 << self._capacity - size

    def best_two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Two items' sizes with the largest sum up to `room` that is over `more_than`."""
        for total in range(room, more_than, -1):
            # Bit s stays where both s and total - s are there.
            pairs = self._sizes & (self._backwards >> self._capacity - total)
            if total % 2 == 0 and len(self._items[total // 2]) == 1:
                pairs &= ~(1 << total // 2)
            if pairs:
                size = pairs.bit_length() - 1
                return size, total - size
        return None


def best_two_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size (1 to `capacity`): the number of its bin, and where it starts there."""
    left = _Unpacked(sizes, capacity)
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    number = 0
    while first := left.largest(capacity):
        packed, room = [], capacity
        size = first
        while size:
            packed.append((size, left.take(size)))
            room -= size
            size = left.largest(room)
        if room and (pair := left.best_two(room + packed[-1][0], packed[-1][0])):
            # Filling takes falling sizes, so the last one is the smallest.
            smallest = packed.pop()
            packed += [(size, left.take(size)) for size in pair]
            left.put_back(*smallest)
        start = 0
        for size, item in packed:
            bins[item], starts[item] = number, start
            start += size
        number += 1
    return bins, starts


def place_whole(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Places for documents of these lengths: rows of (document, piece, start, length, sequence, offset).

    Only documents over `capacity` are cut: a first piece of what is over, if any, then full ones.
    """
    first = (lengths - 1) % capacity + 1
    bins, offsets = best_two_fit(first, capacity)
    n = len(lengths)
    heads = np.stack([np.arange(n), np.zeros(n, int), np.zeros(n, int), first, bins, offsets], 1)
    full = (lengths - first) // capacity
    doc = np.repeat(np.arange(n), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    after = bins.max(initial=-1) + 1 + np.arange(len(doc))
    size = np.full(len(doc), capacity)
    rest = np.stack([doc, nth + 1, first[doc] + nth * capacity, size, after, np.zeros(len(doc), int)], 1)
    return np.concatenate([heads, rest])


def pack_whole_documents(docs: DataFrame, tokenizer_json: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the ids of all texts, each text's followed by `end_id`, whole wherever a sequence can hold them.

    Returns one row per piece: doc_id, piece (from 0), start (its document's ids before it), length,
    sequence_id, offset (its place in the sequence, without gaps) and ids (little-endian unsigned 32-bit).
    Documents are dealt to tasks by a hash of id and text, so one source or id doesn't fill a task. A
    null text is an empty one and takes one id. Rows without a doc_id, and repeated rows, are packed like
    others. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        following = TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        lengths: list[np.ndarray] = []
        held: list[bytes] = []
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal following, size
            counts, data = np.concatenate(lengths), b"".join(held)
            held.clear()
            before = np.cumsum(counts) - counts
            places = place_whole(counts, sequence_length)
            for i in range(0, len(places), 4096):
                doc, piece, start, length, sequence, offset = places[i : i + 4096].T
                first = 4 * (before[doc] + start)
                ids = [data[a:b] for a, b in zip(first.tolist(), (first + 4 * length).tolist(), strict=True)]
                columns = [
                    pa.array([doc_ids[d] for d in doc.tolist()], pa.int64()),
                    pa.array(piece, pa.int32()),
                    *map(pa.array, (start, length, sequence + following, offset)),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=_PIECES)
            following += int(places[:, 4].max()) + 1
            size = 0
            doc_ids.clear()
            lengths.clear()

        for batch in batches:
            texts = batch.column("text").to_pylist()
            if not texts:
                continue
            ids, starts = encoder(tokenizer_json).encode(texts)
            ids = np.insert(ids, starts[1:], end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(np.diff(starts) + 1)
            held.append(ids.astype("<u4").tobytes())
            size += len(ids)
            if size >= GROUP_IDS:
                yield from close()
        if size:
            yield from close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    # Sorted, so that a task that runs again packs the same groups.
    return (
        rows.withColumn("deal", F.xxhash64("doc_id", "text"))
        .repartition("deal")
        .sortWithinPartitions("deal", "doc_id")
        .drop("deal")
        .mapInArrow(pack, "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary")
    )
