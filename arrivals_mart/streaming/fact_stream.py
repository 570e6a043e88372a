"""Keep the arrivals fact up to date from a stream of delivered arrival files.

Each micro-batch reads new files, keeps air records to known states (a
stream-static semi join against the broadcast state codes) and drops every
combination of the eight raw attributes already seen, in this batch or any
earlier one. That dedupe keeps the seen combinations in the state store, with
no watermark, so no record is ever dropped for arriving late. They grow with the
history, so the store is RocksDB, which holds them on disk.

Rows go out through `foreachBatch`, written under the fact folder as
`state=/arrival_month=/batch=<id>/` with dynamic partition overwrite. A batch
replayed after a restart rewrites exactly its own folders, so nothing is lost
or written twice. Each batch starts numbering `person_id` at the next free id that the batch
before it recorded, so ids are unique and a replayed batch starts at the same one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arrivals_mart import schemas
from arrivals_mart.operators.facts import (
    DEFAULT_FACT_PARTITIONS,
    decode_arrivals,
    destination_filter,
    with_person_id,
    write_fact_table,
)
from arrivals_mart.operators.joins import keep_known_states
from arrivals_mart.sources.parquet_tables import read_arrivals_fact

BATCH_COLUMN = "batch"
# Beside the data, in a folder that Parquet readers skip: the next free person_id after each batch.
BATCH_IDS_FOLDER = "_batch_ids"
ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all partitions of an executor, instead of buffers for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def arrival_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = schemas.RAW_ARRIVALS,
    files_per_batch: int = 1,
    file_format: str = "json",
) -> DataFrame:
    """Arrival files landing in `folder`, oldest first, `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .format(file_format)
        .load(folder)
    )


def new_fact_attributes(stream: DataFrame, states: DataFrame) -> DataFrame:
    """Accepted records whose eight raw attributes were never seen before in the stream."""
    accepted = keep_known_states(stream.where(destination_filter()), "i94addr", states)
    return accepted.select(*schemas.FACT_ATTRIBUTES).dropDuplicates(schemas.FACT_ATTRIBUTES)


def first_person_id(spark: SparkSession, fact_path: str, batch_id: int) -> int:
    """The first free person_id for a batch: what the latest batch before it recorded, or 0."""
    folder = f"{fact_path.rstrip('/')}/{BATCH_IDS_FOLDER}"
    for path in (f"{folder}/{BATCH_COLUMN}={batch_id - 1}", folder):
        try:
            recorded = spark.read.schema("batch_id long, next_id long").option("recursiveFileLookup", True).json(path)
            top = recorded.where(F.col("batch_id") < batch_id).agg(F.max_by("next_id", "batch_id")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        if top is not None:
            return top
    return 0


@contextmanager
def adaptive_planning(session: SparkSession) -> Iterator[None]:
    """Plan with adaptive execution, without which Spark ignores a rebalance.

    A stream with state turns it off in its session. The stream's own part of a batch is
    planned before the batch is handed over; the setting is back before the next one.
    """
    before = session.conf.get(ADAPTIVE)
    session.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        session.conf.set(ADAPTIVE, before)


@contextmanager
def state_on_disk(session: SparkSession) -> Iterator[None]:
    """Streams started within this block keep their state in RocksDB, on the executors' disks.

    Spark's default store holds every row of the state in memory. A store that the session names
    is left as it is, and a restarted stream goes on with the one its checkpoint was written by.
    """
    chosen = session.conf.get(STATE_STORE, None)
    names = [] if chosen else [name for name in ROCKSDB if session.conf.get(name, None) is None]
    for name in names:
        session.conf.set(name, ROCKSDB[name])
    try:
        yield
    finally:
        for name in names:
            session.conf.unset(name)


def fact_batch_writer(fact_path: str, partition_by: Sequence[str]):
    """The `foreachBatch` function: lay a batch out by the partition keys, number it and
    write it under `batch=<id>`, replacing only that batch's folders.

    The dedupe leaves a batch hash-partitioned on all eight attributes, so every
    task would hold rows of every state and month; rebalancing on the layout keys
    first keeps the files per folder few. Ids are added after that last shuffle.
    """
    keys = [*partition_by, BATCH_COLUMN]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = first_person_id(session, fact_path, batch_id)
        ids = Observation("batch_ids")
        with adaptive_planning(session):
            laid_out = batch.hint("rebalance", *partition_by) if partition_by else batch
            rows = with_person_id(laid_out, first).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            (
                rows.observe(ids, F.max("person_id").alias("top"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*keys)
                .parquet(fact_path)
            )
        top = ids.get["top"]
        following = F.lit(first if top is None else top + 1).cast("long").alias("next_id")
        session.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch_id"), following).write.mode(
            "overwrite"
        ).json(f"{fact_path.rstrip('/')}/{BATCH_IDS_FOLDER}/{BATCH_COLUMN}={batch_id}")

    return write


def start_fact_stream(
    stream: DataFrame,
    states: DataFrame,
    fact_path: str,
    checkpoint_path: str,
    partition_by: Sequence[str] = DEFAULT_FACT_PARTITIONS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that appends new fact rows to `fact_path`.

    With `available_now` the query processes every file present and stops;
    otherwise it runs on `processing_time` triggers until stopped. Restarting
    with the same `checkpoint_path` resumes where it left off.
    """
    rows = decode_arrivals(new_fact_attributes(stream, states))
    writer = rows.writeStream.foreachBatch(fact_batch_writer(fact_path, partition_by)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_streamed_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The streamed fact, in the fact's columns (the batch folders are left out)."""
    schema = T.StructType([*schemas.ARRIVALS_FACT.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    table = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(fact_path)
    return table.select(*schemas.ARRIVALS_FACT.names)


def compact_streamed_fact(
    spark: SparkSession, streamed_path: str, fact_path: str, partition_by: Sequence[str] = DEFAULT_FACT_PARTITIONS
) -> DataFrame:
    """Rewrite a streamed fact into the batch layout (`state=/arrival_month=`), keeping its ids.

    Micro-batches leave one `batch=<id>` folder per batch under each partition;
    compacting merges them into a few files per partition. Run it on a copy
    that no stream is writing to, into a different folder. Returns the compacted
    fact read back.
    """
    write_fact_table(read_streamed_fact(spark, streamed_path), fact_path, partition_by)
    return read_arrivals_fact(spark, fact_path)
