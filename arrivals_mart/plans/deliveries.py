"""Keep the record table and the arrivals fact current as files are delivered.

A delivery is merged into the record table, where the latest version of each record wins. The records
that were added, changed or moved give the periods (recorded year and month) whose fact rows may differ;
only those periods are built anew and replaced. All other files stay as they are.

A run may stop at any point. Whatever a delivery replaces is first written in full to a folder of its
own. A line in the store's log then says that it is ready, and only after that are the tables touched.
The next run starts by putting in place again what is ready but not marked as done. Replacing a block or
a period twice by the same rows changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_mart import schemas
from arrivals_mart.functions.columns import to_int
from arrivals_mart.operators import revisions
from arrivals_mart.operators.facts import (
    decode_arrivals,
    fact_attributes,
    next_person_id,
    record_next_person_id,
    with_person_id,
)
from arrivals_mart.plans.warehouse import REFRESHABLE_FACT_PARTITIONS
from arrivals_mart.sources.parquet_tables import read_arrivals_fact
from arrivals_mart.workspace import job_folder

Period = tuple[int | None, int | None]

LOG_SCHEMA = (
    "delivery string, state string, staged string, "
    "periods array<struct<year:int,month:int>>, next_person_id long"
)
READY, DONE = "ready", "done"
#: The folder name that stands for a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DeliveryStore:
    """The folders of a record table and its fact under one root."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/arrival_records"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_tables/immigration_data.parquet"

    @property
    def log(self) -> str:
        return f"{self.root}/delivery_log"


def _append_log(spark: SparkSession, store: DeliveryStore, *line) -> None:
    spark.createDataFrame([line], LOG_SCHEMA).coalesce(1).write.mode("append").json(store.log)


def _unfinished(spark: SparkSession, store: DeliveryStore) -> list[T.Row]:
    """Deliveries that are ready but not done: at most the one that a stopped run left."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(store.log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    done = log.where(F.col("state") == DONE).select("delivery")
    return log.where(F.col("state") == READY).join(done, "delivery", "left_anti").collect()


def in_periods(year: Column, month: Column, periods: Iterable[Period]) -> Column:
    """Whether a row's year and month are one of `periods`; a missing value is one of its own."""
    found = F.lit(False)
    for y, m in periods:
        found = found | (year.eqNullSafe(F.lit(y).cast("int")) & month.eqNullSafe(F.lit(m).cast("int")))
    return found


def changed_periods(merge: revisions.Merge) -> list[Period]:
    """The periods of records that a merge adds or changes, where they were and where they are.

    The driver gets one row per period, so a few for each year of records.
    """
    columns = [c for c in merge.after.columns if c != revisions.BLOCK_COLUMN]
    period = F.struct(to_int("i94yr").alias("year"), to_int("i94mon").alias("month"))

    def versions(df: DataFrame, name: str) -> DataFrame:
        return df.select("cicid", F.struct(*columns).alias(name), period.alias(f"{name}_period"))

    both = versions(merge.after, "new").join(versions(merge.before, "old"), "cicid", "left")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
    # A record without an earlier version has no old period, which isn't a period of missing values.
    touched = changed.select(F.explode(F.array_compact(F.array("new_period", "old_period"))).alias("period")).distinct()
    return [(r.period.year, r.period.month) for r in touched.collect()]


def _put_in_place(spark: SparkSession, store: DeliveryStore, delivery: T.Row) -> None:
    """Replace the staged blocks and periods. Doing it again gives the same tables."""
    blocks = spark.read.parquet(f"{delivery.staged}/records")
    revisions.write_blocks(blocks, store.records)
    record_next_person_id(spark, store.fact, delivery.next_person_id, REFRESHABLE_FACT_PARTITIONS)
    staged = read_arrivals_fact(spark, f"{delivery.staged}/fact")
    for year, month in delivery.periods:
        rows = staged.where(in_periods(F.col("arrival_year"), F.col("arrival_month"), [(year, month)]))
        folder = "/".join(
            f"{name}={NO_VALUE if value is None else value}"
            for name, value in (("arrival_year", year), ("arrival_month", month))
        )
        # The whole period is replaced, so a state left without rows keeps none.
        rows.drop("arrival_year", "arrival_month").write.mode("overwrite").partitionBy("state").parquet(
            f"{store.fact}/{folder}"
        )
    _append_log(spark, store, delivery.delivery, DONE, None, None, None)


def finish_stopped_delivery(spark: SparkSession, root: str) -> int:
    """Put in place what a stopped run had ready. Returns how many deliveries that were."""
    store = DeliveryStore(root.rstrip("/"))
    unfinished = _unfinished(spark, store)
    for delivery in unfinished:
        _put_in_place(spark, store, delivery)
    return len(unfinished)


def apply_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    states: DataFrame,
    root: str,
    block_size: int = revisions.DEFAULT_BLOCK_SIZE,
) -> list[Period]:
    """Merge a delivery of arrival records into the store at `root` and bring its fact up to date.

    Deliveries may come in any order and grouping, and again: the tables end up the same. If a run
    stops, run it again; until then readers may see some of its blocks and periods replaced. One run at a
    time may write to a store. Returns the periods whose fact rows were replaced, none if the delivery
    held nothing new. A record without a year or month belongs to a period of its own.

    Staged rows lie under the session's shared checkpoint folder, which must outlive a stopped run.
    """
    store = DeliveryStore(root.rstrip("/"))
    finish_stopped_delivery(spark, root)
    name = uuid.uuid4().hex
    staged = job_folder(spark, "deliveries", name)
    merge = revisions.merge_deliveries(spark, delivery, store.records, block_size)
    periods = changed_periods(merge)
    if not periods:
        return []
    revisions.write_blocks(merge.blocks, f"{staged}/records")
    merged = spark.read.schema(merge.blocks.schema).parquet(f"{staged}/records")
    records = merged.select(*delivery.columns)
    try:
        others = spark.read.schema(merged.schema).option("pathGlobFilter", "*.parquet").parquet(store.records)
        replaced = merged.select(revisions.BLOCK_COLUMN).distinct()
        records = records.unionByName(others.join(replaced, revisions.BLOCK_COLUMN, "left_anti").select(*delivery.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    in_question = records.where(in_periods(to_int("i94yr"), to_int("i94mon"), periods))
    attributes = fact_attributes(in_question, states, dedupe=False)
    # Ranges of period and state put equal records together as well as the rows of a folder: one shuffle for both.
    periods_first = ["i94yr", "i94mon", "i94addr"]
    others = [c for c in attributes.columns if c not in periods_first]
    rows = decode_arrivals(attributes.repartitionByRange(*periods_first, *others).distinct())
    first = next_person_id(spark, store.fact)
    numbered = with_person_id(rows, first)
    numbered.write.partitionBy("arrival_year", "arrival_month").parquet(f"{staged}/fact")
    top = spark.read.schema(schemas.ARRIVALS_FACT).parquet(f"{staged}/fact").agg(F.max("person_id")).first()[0]
    following = first if top is None else top + 1
    _append_log(spark, store, name, READY, staged, periods, following)
    finish_stopped_delivery(spark, root)
    return periods
