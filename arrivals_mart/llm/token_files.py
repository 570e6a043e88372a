"""Token-id files: texts as entropy-coded token ids, in the order of their document ids.

A data set is a folder of Parquet files whose rows are segments (see `static_ans`). A segment holds
whole documents; its documents' ids and lengths stand beside it. `part` and `segment` order the
segments, and `ids_before` counts the ids of earlier segments of the same part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_mart.llm import static_ans
from arrivals_mart.llm.token_ids import encoder

SEGMENT_IDS = 1 << 20
_SEGMENTS = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int64()),
        ("ids_before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("ids", pa.binary()),
    ]
)
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode `text` of each row of `docs` and write the ids, each text's followed by `end_id`, to a new folder.

    Rows are in ascending `doc_id`, rows without one first; rows that share one are in the order of
    their texts' hashes. A null text is an empty one. Other columns are ignored. An empty table
    gives files without segments. Memory holds one segment: about `SEGMENT_IDS` ids, or one text.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        before = number = size = 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            nonlocal before, number, size, held
            doc_ids = [d for ids, _, _ in held for d in ids]
            lengths = np.concatenate([n for _, n, _ in held])
            payload = static_ans.encode(np.concatenate([ids for _, _, ids in held]))
            row = {"part": part, "segment": number, "ids_before": before, "n_ids": size}
            row |= {"doc_ids": doc_ids, "doc_lengths": lengths.tolist(), "ids": payload}
            before, number, size, held = before + size, number + 1, 0, []
            return pa.RecordBatch.from_pylist([row], _SEGMENTS)

        for batch in batches:
            texts = batch.column("text").to_pylist()
            if not texts:
                continue
            ids, starts = encoder(tokenizer_json).encode(texts)
            ids = np.insert(ids, starts[1:], end_id)
            lengths = np.diff(starts) + 1
            held.append((batch.column("doc_id").to_pylist(), lengths, ids))
            size += len(ids)
            if size >= SEGMENT_IDS:
                yield close()
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    keys = ["doc_id", "tie"]
    (
        rows.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("tie")
        .mapInArrow(segments, "part int, segment long, ids_before long, n_ids long, "
                    "doc_ids array<long>, doc_lengths array<long>, ids binary")
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids.

    `ids` are little-endian unsigned 32-bit integers, the end id included. Segments decode in
    parallel; a damaged block raises an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = static_ans.decode(row["ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(texts, pa.binary())],
                    schema=_DOCUMENTS,
                )

    segments = spark.read.parquet(path)
    # One row per part, so the running total over parts stays small at any size.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select(
        "part", (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("first")
    )
    placed = segments.join(parts, "part").select(
        (F.col("first") + F.col("ids_before")).alias("before"), "doc_ids", "doc_lengths", "ids"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")
