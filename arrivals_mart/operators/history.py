"""Every delivered version of each arrival record, with the time it was valid.

The record table keeps only the latest version. This one keeps them all, so that a figure can be worked out
again as it was on the day it was published. It lies in the same blocks of record numbers: a delivery reads
and replaces only the blocks that hold one of its records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_mart.operators.joins import bounded_broadcast
from arrivals_mart.operators.revisions import BLOCK_COLUMN, BROADCAST_NUMBERS, DEFAULT_BLOCK_SIZE, write_blocks
from arrivals_mart.schemas import RAW_ARRIVALS
from arrivals_mart.workspace import staged

VERSION_FIELDS = [
    T.StructField("version", T.IntegerType()),
    T.StructField("valid_to", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
]

RECORD_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER versions AS INTEGER) AS version, lead(dtadfile) OVER versions AS valid_to,
       lead(cicid) OVER versions IS NULL AS is_current
FROM (SELECT DISTINCT * FROM arrivals) AS d
WINDOW versions AS (PARTITION BY cicid ORDER BY dtadfile NULLS FIRST, source_file NULLS FIRST)
"""


def with_versions(records: DataFrame) -> DataFrame:
    """The distinct rows of `records` with version (1, 2, ... per record number), valid_to and is_current.

    Versions follow `dtadfile` as text, a missing one first, then `source_file`, then the other columns: the
    order in which the record table picks its rows, so the current versions are the record table.
    """
    order = Window.partitionBy("cicid").orderBy("dtadfile", "source_file", *records.columns)
    following = F.lead(F.struct("dtadfile")).over(order)
    # Ranges of record numbers serve the comparison, the numbering and the blocks: one shuffle of whole rows.
    return records.repartitionByRange("cicid").distinct().select(
        *records.columns,
        F.row_number().over(order).alias("version"),
        following["dtadfile"].alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def read_history(spark: SparkSession, path: str, schema: T.StructType = RAW_ARRIVALS) -> DataFrame:
    """The history table at `path`, without its block column."""
    full = T.StructType([*schema.fields, *VERSION_FIELDS, T.StructField(BLOCK_COLUMN, T.LongType())])
    return spark.read.schema(full).option("pathGlobFilter", "*.parquet").parquet(path).drop(BLOCK_COLUMN)


def add_to_history(spark: SparkSession, delivery: DataFrame, path: str, block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Add the versions in `delivery` to the history at `path`, creating it if absent.

    Deliveries may come in any order and grouping, and again: the table ends up the same, and a delivery
    without a new version writes nothing. Earlier versions of its records get a new end where one follows.
    """
    block = F.floor(F.col("cicid") / F.lit(block_size)).cast("long")
    schema = T.StructType([*delivery.schema.fields, *VERSION_FIELDS, T.StructField(BLOCK_COLUMN, T.LongType())])
    try:
        known = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        write_blocks(with_versions(delivery).withColumn(BLOCK_COLUMN, block), path)
        return

    def in_blocks_of(rows: DataFrame) -> DataFrame:
        blocks = bounded_broadcast(rows.select(block.alias(BLOCK_COLUMN)).distinct())
        return known.join(blocks, BLOCK_COLUMN, "left_semi")

    def numbers_of(rows: DataFrame) -> DataFrame:
        return bounded_broadcast(rows.select("cicid").distinct(), BROADCAST_NUMBERS)

    versions = staged(delivery.distinct())
    earlier = in_blocks_of(versions).join(numbers_of(versions), "cicid", "left_semi").select(*delivery.columns)
    fresh = staged(versions.exceptAll(earlier))
    if fresh.isEmpty():
        return
    touched, numbers = in_blocks_of(fresh), numbers_of(fresh)
    changed = touched.join(numbers, "cicid", "left_semi").select(*delivery.columns).unionByName(fresh)
    # Records without a new version keep their rows as they are.
    kept = touched.join(numbers, "cicid", "left_anti")
    write_blocks(kept.unionByName(with_versions(changed).withColumn(BLOCK_COLUMN, block)), path)


def records_on(history: DataFrame, day: str) -> DataFrame:
    """The record table as it was on `day` (yyyymmdd): each record's version that was valid then."""
    arrived = F.col("dtadfile").isNull() | (F.col("dtadfile") <= day)
    lasts = F.col("is_current") | (F.col("valid_to") > day)
    return history.where(arrived & lasts).drop("version", "valid_to", "is_current")
