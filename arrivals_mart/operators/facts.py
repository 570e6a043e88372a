"""The arrivals fact: one row per distinct combination of eight raw attributes.

Plan shape at scale: the scan reads the nine columns used, with the destination
and mode predicates pushed into Parquet; a semi join against the broadcast set
of known state codes drops unknown destinations before any shuffle; the
distinct is one hash aggregate, partial on the map side, shuffled on the hash
of all eight attributes, which spreads even a destination holding a third of
all records over every task. Decoding is a single projection after the merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_mart.functions.columns import (
    DEFAULT_VISA_LABEL,
    arrival_key,
    sas_date,
    stay_days,
    to_int,
    visa_label,
)
from arrivals_mart.operators.joins import DEFAULT_BROADCAST_ROWS, keep_known_states
from arrivals_mart.schemas import FACT_ATTRIBUTES
from arrivals_mart.sources.parquet_tables import write_table

AIR = 1
DEFAULT_FACT_PARTITIONS = ("state", "arrival_month")


def destination_filter(modes: Sequence[int] = (AIR,)) -> Column:
    """Records with a destination and one of the travel `modes`; a NULL mode fails."""
    return F.col("i94addr").isNotNull() & F.col("i94mode").isin([float(m) for m in modes])


def accepted_records(
    raw: DataFrame,
    states: DataFrame,
    modes: Sequence[int] = (AIR,),
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Raw records the fact build accepts, repeated records each time."""
    return keep_known_states(raw.where(destination_filter(modes)), "i94addr", states, max_broadcast_rows)


def decode_arrivals(
    attrs: DataFrame, unknown_visa: str = DEFAULT_VISA_LABEL, keep: Sequence[str] = ()
) -> DataFrame:
    """The fact columns from the eight raw attributes, in one projection, then `keep`."""
    arrival = sas_date("arrdate")
    departure = sas_date("depdate")
    return attrs.select(
        to_int("i94yr").alias("arrival_year"),
        to_int("i94mon").alias("arrival_month"),
        F.col("i94addr").alias("state"),
        arrival.alias("arrival_date"),
        departure.alias("departure_date"),
        to_int("i94bir").alias("age"),
        visa_label("i94visa", unknown_visa).alias("visa_categories"),
        F.col("gender"),
        stay_days(departure, arrival).alias("stayed_days"),
        *keep,
    )


def fact_attributes(
    raw: DataFrame,
    states: DataFrame,
    modes: Sequence[int] = (AIR,),
    dedupe: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The eight raw attributes of the fact rows, merged unless `dedupe` is False.

    Merging happens on raw values, before decoding: visa codes 3 and NULL stay
    separate rows although both decode to the same label. NULLs compare equal.
    """
    accepted = accepted_records(raw, states, modes, max_broadcast_rows).select(*FACT_ATTRIBUTES)
    return accepted.distinct() if dedupe else accepted


def arrival_rows(
    raw: DataFrame,
    states: DataFrame,
    modes: Sequence[int] = (AIR,),
    unknown_visa: str = DEFAULT_VISA_LABEL,
    dedupe: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows without the surrogate key."""
    attrs = fact_attributes(raw, states, modes, dedupe, max_broadcast_rows)
    return decode_arrivals(attrs, unknown_visa)


def with_person_id(rows: DataFrame, offset: int | Column = 0) -> DataFrame:
    """Add `person_id`: unique and non-NULL within one run, not stable between runs.

    Ids are the partition index in the high bits and the row's position in its
    partition in the low bits, plus `offset`. Add them after the last shuffle, so
    a retried task renumbers only its own partition.
    """
    ids = F.monotonically_increasing_id()
    if not (isinstance(offset, int) and offset == 0):
        ids = ids + (F.lit(offset) if isinstance(offset, int) else offset)
    return rows.withColumn("person_id", ids)


def build_arrivals_fact(
    raw: DataFrame,
    states: DataFrame,
    modes: Sequence[int] = (AIR,),
    unknown_visa: str = DEFAULT_VISA_LABEL,
    dedupe: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The arrivals fact.

    Keeps air records (`modes`) with a destination, merges records equal in the
    eight raw attributes (so matching travellers collapse into one row), keeps
    destinations that are a state code of `states` exactly, decodes dates, visa
    label and stay, and adds a unique `person_id`. `dedupe=False` keeps every
    accepted record instead.
    """
    rows = arrival_rows(raw, states, modes, unknown_visa, dedupe, max_broadcast_rows)
    return with_person_id(rows)


def write_arrivals_fact(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = DEFAULT_FACT_PARTITIONS,
    id_offset: int | Column = 0,
    mode: str = "overwrite",
) -> None:
    """Write fact rows (without `person_id`) as partitioned Parquet, replacing `path`.

    Rows are rebalanced on the partition keys, then numbered, then written, so
    ids are assigned after the last shuffle. The largest id is observed during
    the write and the next free id is kept in `path/_person_ids`, a folder that
    Parquet readers skip, so a later refresh needs no scan to number new rows.
    """
    keys = list(partition_by)
    laid_out = rows.hint("rebalance", *keys) if keys else rows
    numbered = with_person_id(laid_out, id_offset)
    obs = Observation("fact_ids")
    observed = numbered.observe(obs, F.max("person_id").alias("top"))
    writer = observed.write.mode(mode)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)
    top = obs.get["top"]
    record_next_person_id(rows.sparkSession, path, 0 if top is None else top + 1, keys, replaced=mode == "overwrite")


NEXT_ID_FOLDER = "_person_ids"
MARKER_SCHEMA = "next_person_id long, partition_by string"


def _marker(spark: SparkSession, path: str):
    try:
        return spark.read.schema(MARKER_SCHEMA).json(f"{path.rstrip('/')}/{NEXT_ID_FOLDER}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_next_person_id(
    spark: SparkSession, path: str, next_id: int, partition_by: Sequence[str] | None = None, replaced: bool = False
) -> None:
    """Keep the next free person_id of the fact at `path` (never lowering a larger one)
    and its partition keys, in a one-row marker beside the data. A `replaced` fact has no marker yet."""
    row = None if replaced else _marker(spark, path)
    current = row[0] if row is not None and row[0] is not None else 0
    layout = ",".join(partition_by) if partition_by is not None else (row[1] if row is not None else None)
    value = max(current, int(next_id))
    spark.createDataFrame([(value, layout)], MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{path.rstrip('/')}/{NEXT_ID_FOLDER}"
    )


def fact_layout(spark: SparkSession, path: str) -> list[str] | None:
    """The partition keys the fact at `path` was written with, if its writer recorded them."""
    row = _marker(spark, path)
    if row is None or row[1] is None:
        return None
    return [k for k in row[1].split(",") if k]


def next_person_id(spark: SparkSession, path: str, scan_if_missing: bool = True) -> int | None:
    """The next free person_id of the fact at `path`.

    Read from the marker the writers keep; without it (a fact written by other
    code) the largest id is found by scanning the column when `scan_if_missing`.
    """
    row = _marker(spark, path)
    if row is not None and row[0] is not None:
        return int(row[0])
    if not scan_if_missing:
        return None
    try:
        top = spark.read.schema("person_id long").option("pathGlobFilter", "*.parquet").parquet(path).agg(
            F.max("person_id")
        ).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return 0 if top is None else top + 1


def write_fact_table(fact: DataFrame, path: str, partition_by: Sequence[str] = DEFAULT_FACT_PARTITIONS) -> None:
    """Write an already keyed fact as partitioned Parquet, replacing `path`."""
    write_table(fact, path, partition_by)


def _normalized(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 merge in the distinct, so they must share a key too.
        return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(name)
    return c


def stable_arrival_rows(
    raw: DataFrame,
    states: DataFrame,
    modes: Sequence[int] = (AIR,),
    unknown_visa: str = DEFAULT_VISA_LABEL,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows with `arrival_key` in place of `person_id`.

    The key is a SHA-256 of the eight raw attributes (NULL kept apart from every
    value), so it is the same in every run, whatever the input order,
    partitioning or cluster size, and survives refreshes of other months.
    """
    attrs = fact_attributes(raw, states, modes, True, max_broadcast_rows)
    types = {f.name: f.dataType for f in attrs.schema.fields}
    keyed = attrs.select(*[_normalized(n, types[n]) for n in FACT_ATTRIBUTES]).withColumn(
        "arrival_key", arrival_key(FACT_ATTRIBUTES)
    )
    return decode_arrivals(keyed, unknown_visa, keep=["arrival_key"])
