"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

All rows are dealt to the leaves of a hyperplane tree fitted on a bounded sample; large leaves are cut into
blocks. An anchor goes to the blocks of the leaves that its score windows reach, where it is compared with
every row. Each block is one group of rows, and anchors stream past it, so memory is bounded by the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.llm.hyperplane_tree import HyperplaneTree

# The tree is fitted on about this many rows (at most twice as many), which the driver holds.
SAMPLE_ROWS = 4096
BLOCK_ROWS = 8192
_ANCHORS_AT_ONCE = 256
_MATCH = "anchor_id long, slot int, positive_id long, positive_score long, score long, partner_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NO_POSITIVE = "array<struct<positive_score:long,positive_id:long>>"


def _matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole-number components, one row per vector; shorter vectors end in zeros."""
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(vectors.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


class _Index:
    """What every task knows: the tree, the sample it was fitted on and how leaves are cut into blocks."""

    def __init__(self, sample: DataFrame, rows: int, width: int, scale: int, block_rows: int):
        held = sample.collect()
        self.width, self.scale = width, scale
        self.ids, self.labels = np.array([r.vec_id for r in held], np.int64), np.array([r.label for r in held])
        self.vectors = _matrix(pa.array([r.vector for r in held], pa.list_(pa.float64())), width, scale)
        self.tree = HyperplaneTree(self.vectors, max(1, block_rows * len(self.ids) // max(rows, 1)))
        self._block_rows = block_rows

    def set_rows(self, ranges: list[tuple], rows_in_leaf: dict[int, int]) -> None:
        self.tree.set_ranges(ranges)
        rows = np.array([rows_in_leaf.get(leaf, 0) for leaf in range(self.tree.leaves)])
        self.parts = -(-rows // self._block_rows)
        self.first = np.cumsum(self.parts) - self.parts
        self.blocks = int(self.parts.sum())

    def blocks_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        leaf, _ = self.tree.deal(vectors)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[leaf] + mixed.astype(np.int64) % self.parts[leaf]


def _summarise(rows: DataFrame, index: _Index) -> None:
    """Give the index the distance ranges and leaf sizes of all rows; what is collected grows with the tree only."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, found = index.tree.deal(_matrix(batch.column("vector"), index.width, index.scale))
            leaves, counts = np.unique(leaf, return_counts=True)
            found += [(-1, a, 0, 0.0, 0.0, 0.0, float(n)) for a, n in zip(leaves.tolist(), counts.tolist(), strict=True)]
            if found:
                names = ["split", "subtree", "point", "near", "far", "shortest", "longest"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=names)

    per_batch = rows.select("vector").mapInArrow(
        ranges, "split long, subtree long, point long, near double, far double, shortest double, longest double"
    )
    # Rows with split -1 carry a leaf's number of rows.
    total = per_batch.groupBy("split", "subtree", "point").agg(
        F.min("near"), F.max("far"), F.min("shortest"), F.max("longest"), F.sum("longest").alias("rows")
    ).collect()
    index.set_rows([tuple(r)[:7] for r in total if r.split >= 0], {r.subtree: int(r.rows) for r in total if r.split < 0})


def _best_known(index: _Index, ids, labels, scores, same: bool, least, most, take: int) -> np.ndarray:
    """`least`, raised to the score of each window's `take`-th best partner within the sample."""
    partner = ((labels[:, None] == index.labels) == same) & (ids[:, None] != index.ids)
    raised = least.copy()
    if len(index.ids) < take:
        return raised
    for slot in range(least.shape[1]):
        inside = partner & (scores >= least[:, slot, None]) & (scores <= most[:, slot, None])
        known = np.partition(np.where(inside, scores, -np.inf), -take, axis=1)[:, -take]
        raised[:, slot] = np.maximum(raised[:, slot], known)
    return raised


def _match(rows: DataFrame, anchors: DataFrame, index: _Index, same: bool, take: int, window: tuple[int, int]) -> DataFrame:
    """For each anchor and window, the best `take` partners of each block, of the `same` label or another.

    `anchors` have the columns of `rows` and `positives`. Each positive's score gives a window, in percent of
    it; an anchor without positives has one window that holds everything.
    """
    vector_type = rows.schema["vector"].dataType.simpleString()
    label_type = rows.schema["label"].dataType.simpleString()
    schema = f"block long, anchor boolean, vec_id long, label {label_type}, vector {vector_type}, positives {_NO_POSITIVE}"
    low, high = window

    def windows(positives: list[list[dict] | None]) -> tuple[np.ndarray, np.ndarray]:
        slots = max(1, *(len(p or ()) for p in positives))
        least, most = np.full((len(positives), slots), np.inf), np.full((len(positives), slots), -np.inf)
        for i, held in enumerate(positives):
            for slot, positive in enumerate(held or ()):
                score = positive["positive_score"]
                least[i, slot], most[i, slot] = -(-low * score // 100), high * score // 100
            if not held:
                least[i, 0], most[i, 0] = -np.inf, np.inf
        return least, most

    def deal_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = index.blocks_of(batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), index.width, index.scale))
            yield _labelled(batch, block, False)

    def _labelled(batch: pa.RecordBatch, block: np.ndarray, anchor: bool) -> pa.RecordBatch:
        columns = {"block": pa.array(block, pa.int64()), "anchor": pa.array(np.full(len(block), anchor))}
        columns |= {name: batch.column(name) for name in ("vec_id", "label", "vector", "positives")}
        return pa.RecordBatch.from_pydict(columns)

    def deal_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), _ANCHORS_AT_ONCE):
                batch = whole.slice(first, _ANCHORS_AT_ONCE)
                vectors = _matrix(batch.column("vector"), index.width, index.scale)
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
                least, most = windows(batch.column("positives").to_pylist())
                least = _best_known(index, ids, labels, vectors @ index.vectors.T, same, least, most, take)
                for leaf, at in index.tree.reach(vectors, least, most):
                    for part in range(index.parts[leaf]):
                        yield _labelled(batch.take(pa.array(at)), np.full(len(at), index.first[leaf] + part), True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        block, rows = None, None
        for batch in batches:
            kind = 2 * batch.column("block").to_numpy() + batch.column("anchor").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)] if len(kind) else []
            for a, b in zip(edges, edges[1:], strict=False):
                part, now = batch.slice(a, b - a), int(kind[a]) // 2
                if now != block:
                    block, held, rows = now, [], None
                if not kind[a] % 2:
                    held.append(part)
                    continue
                if rows is None:
                    rows = _block_rows(held, index)
                for first in range(0, len(part), _ANCHORS_AT_ONCE):
                    yield from partners(part.slice(first, _ANCHORS_AT_ONCE), *rows)

    def partners(anchors: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The best partners within one block, whose rows are in the order of their ids."""
        n = len(ids)
        if not n:
            return
        own, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(zero_copy_only=False)
        scores = (_matrix(anchors.column("vector"), index.width, index.scale) @ vectors.T).astype(np.int64)
        partner = ((own_labels[:, None] == labels) == same) & (own[:, None] != ids)
        # One number orders by score, then by falling place, which is the order of ids.
        keys = scores * n + np.arange(n - 1, -1, -1)
        positives = anchors.column("positives").to_pylist()
        least, most = windows(positives)
        found = []
        for i, anchor in enumerate(own.tolist()):
            mine = np.sort(keys[i][partner[i]])
            for slot in range(max(1, len(positives[i] or ()))):
                end = len(mine) if most[i, slot] == np.inf else np.searchsorted(mine, (int(most[i, slot]) + 1) * n)
                about = positives[i][slot] if positives[i] else {"positive_id": None, "positive_score": None}
                for key in mine[max(0, end - take) : end].tolist():
                    if key // n >= least[i, slot]:
                        partner_id = int(ids[n - 1 - key % n])
                        found.append((anchor, slot, about["positive_id"], about["positive_score"], key // n, partner_id))
        if found:
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            names = ["anchor_id", "slot", "positive_id", "positive_score", "score", "partner_id"]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    dealt = rows.withColumn("positives", F.lit(None).cast(_NO_POSITIVE)).mapInArrow(deal_rows, schema)
    dealt = dealt.union(anchors.select("vec_id", "label", "vector", "positives").mapInArrow(deal_anchors, schema))
    # A number of its own for each block: comparing takes long on few bytes, so small blocks must not be merged.
    return (
        dealt.repartition(max(1, index.blocks), "block").sortWithinPartitions("block", "anchor").mapInArrow(compare, _MATCH)
    )


def _block_rows(held: list[pa.RecordBatch], index: _Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not held:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, index.width))
    ids = np.concatenate([b.column("vec_id").to_numpy() for b in held])
    labels = np.concatenate([b.column("label").to_numpy(zero_copy_only=False) for b in held])
    vectors = np.concatenate([_matrix(b.column("vector"), index.width, index.scale) for b in held])
    order = np.argsort(ids, kind="stable")
    return ids[order], labels[order], vectors[order]


def _best(matches: DataFrame, keys: list[str], take: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "partner_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and each of its best `positives`, the best `negatives` within a window of scores.

    `vectors` has vec_id, embedding (an array of numbers) and label; other columns are ignored. A component x
    counts as floor(scale * x), so that a score, the inner product with the anchor, is a whole number and the
    same in every run. Higher scores come first, then smaller ids. Positives are other rows with the anchor's
    label. Negatives have another label and a score within `window`, in percent of the positive's score.

    Rows without an id or a label, without a vector or with a null or non-finite component take no part.
    Vectors may differ in length; the shorter ones end in zeros. Repeated rows count each time as partners,
    but rows with the anchor's id are never its partners; of several anchors with one id, the least (by
    label, then vector) is used. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; anchors or positives without a fitting negative have no row.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    named = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    columns = [F.col("vec_id").cast("bigint"), "label", F.col("embedding").alias("vector")]
    anchors = named.where(is_anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("vec_id", "row.label", "row.vector")
    rows = named.select(*columns)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], _RESULT)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count // SAMPLE_ROWS))) == 0).limit(2 * SAMPLE_ROWS)
    index = _Index(sample, count, width, scale, block_rows)
    _summarise(rows, index)

    alone = anchors.withColumn("positives", F.lit(None).cast(_NO_POSITIVE))
    best = _best(_match(rows, alone, index, True, positives, window), ["anchor_id"], positives)
    held = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("score").alias("positive_score"), F.col("partner_id").alias("positive_id"))))
        .alias("positives")
    )
    matches = _match(rows, anchors.join(held, "vec_id"), index, False, negatives, window)
    return _best(matches, ["anchor_id", "slot"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("partner_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
