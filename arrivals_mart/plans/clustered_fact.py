"""A copy of the fact whose files each hold a small range of states, visa categories and arrival dates.

Folders per state and month suit readers who filter on those, but not on a day or a visa category. Here rows
follow a curve through all three columns at once, so that rows close in all of them share a file. Readers
then skip files by their lowest and highest values alone, whichever column they filter on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_mart import schemas
from arrivals_mart.operators.joins import bounded_broadcast
from arrivals_mart.sources.parquet_tables import read_table
from arrivals_mart.workspace import checkpoint_root

COLUMNS = ("visa_categories", "state", "arrival_date")
#: Steps of a column's range on the curve, as a power of two.
BITS = 10
#: Fewer files than this would be too wide to skip any; larger tables get more.
FEWEST_FILES = 256
ROWS_PER_FILE = 2_000_000


def value_counts(fact: DataFrame) -> DataFrame:
    """Rows per value, as text, of each clustered column. Missing values aren't listed."""
    cells = fact.groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in COLUMNS]))
    return cells.select("n", values).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def _steps(counts: DataFrame) -> DataFrame:
    """Where each value lies in its column: the share of rows below its middle, in 2^BITS steps."""
    column = Window.partitionBy("column_name")
    below = F.sum("n").over(column.orderBy("value")) - F.col("n") / 2
    return counts.withColumn("step", F.floor(below / F.sum("n").over(column) * 2**BITS)).drop("n")


def _curve(steps: list[Column]) -> Column:
    """The place on a Z-order curve: the steps' bits in turn, highest first."""
    place = F.lit(0).cast("bigint")
    for bit in range(BITS):
        for i, step in enumerate(reversed(steps)):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * len(steps) + i)
    return place


def write_clustered(fact: DataFrame, path: str, counts: DataFrame, files: int | None = None) -> None:
    """Write the rows of `fact`, unchanged, to at most `files` Parquet files, replacing `path`.

    `counts` are its `value_counts`. Each value's rows may fill many files: rows at the same place of the
    curve are told apart by `person_id`.
    """
    if files is None:
        rows = counts.where(F.col("column_name") == "state").agg(F.sum("n")).first()[0] or 0
        files = max(FEWEST_FILES, rows // ROWS_PER_FILE)
    steps = _steps(counts).checkpoint()
    placed = fact
    for column in COLUMNS:
        known = steps.where(F.col("column_name") == column).select(F.col("value").alias("_value"), F.col("step").alias(f"_{column}"))
        placed = placed.join(bounded_broadcast(known), F.col(column).cast("string") == F.col("_value"), "left").drop("_value")
    place = _curve([F.coalesce(F.col(f"_{column}"), F.lit(0).cast("bigint")) for column in COLUMNS])
    ranged = placed.withColumn("_place", place).repartitionByRange(files, "_place", "person_id")
    ranged.sortWithinPartitions("_place", "person_id").select(*fact.columns).write.mode("overwrite").parquet(path)


def rows_read(copy: DataFrame, counts: DataFrame) -> DataFrame:
    """For each value, its rows and the rows of the files of `copy` that may hold it.

    A file may hold the values from its lowest to its highest. The files that start at or before a value, less
    those that end before it, are running sums over the values in order; no value meets each file.
    """
    extremes = [f(c).cast("string").alias(f"{name}_{c}") for c in COLUMNS for name, f in (("low", F.min), ("high", F.max))]
    files = copy.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows"), *extremes)
    none = F.lit(0).cast("bigint")

    def ends(column: str, name: str) -> Column:
        starts, stops = (F.col("rows"), none) if name == "low" else (none, F.col("rows"))
        return F.struct(
            F.lit(column).alias("column_name"), F.col(f"{name}_{column}").alias("value"),
            none.alias("n"), starts.alias("starts"), stops.alias("stops"),
        )

    ranges = files.select(F.inline(F.array(*[ends(c, name) for c in COLUMNS for name in ("low", "high")]))).where("value IS NOT NULL")
    values = counts.select("column_name", "value", "n", none.alias("starts"), none.alias("stops")).unionByName(ranges)
    summed = values.groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in ("n", "starts", "stops")])
    so_far = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    may_hold = F.sum("starts").over(so_far) - F.sum("stops").over(so_far) + F.col("stops")
    return summed.select("column_name", "value", F.col("n").alias("matching_rows"), may_hold.alias("rows_read"))


def cluster_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the clustered copy of a written fact to `path` and report how much of it each filter reads."""
    checkpoint_root(spark)
    counts = value_counts(fact).checkpoint()
    write_clustered(fact, path, counts)
    return rows_read(read_table(spark, path, schemas.ARRIVALS_FACT), counts)
