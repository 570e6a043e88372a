"""Build, write and check the whole star schema; refresh chosen months of the fact."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_mart import schemas
from arrivals_mart.operators.dimensions import build_states, build_temperatures
from arrivals_mart.operators.facts import (
    DEFAULT_FACT_PARTITIONS,
    arrival_rows,
    fact_layout,
    next_person_id,
    record_next_person_id,
    with_person_id,
    write_arrivals_fact,
)
from arrivals_mart.operators.quality import (
    DIMENSION_FAILURE,
    FACT_FAILURE,
    TableCheck,
    check_tables,
)
from arrivals_mart.sources.parquet_tables import read_arrivals_fact, read_table, write_table
from arrivals_mart.workspace import job_folder

# Partition layout of a fact that supports refreshing single months.
REFRESHABLE_FACT_PARTITIONS = ("arrival_year", "arrival_month", "state")


@dataclass(frozen=True)
class WarehousePaths:
    """The three table folders under an output root."""

    root: str

    @property
    def states(self) -> str:
        return f"{self.root}/dimension_tables/us_states.parquet"

    @property
    def temperatures(self) -> str:
        return f"{self.root}/dimension_tables/temperature_us_states.parquet"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_tables/immigration_data.parquet"


def dimension_checks(paths: WarehousePaths) -> list[TableCheck]:
    """Gates of the dimensions, in check order: temperatures, then states."""
    return [
        TableCheck("temperature_us_states", paths.temperatures, schemas.TEMPERATURES),
        TableCheck("us_states", paths.states, schemas.STATES),
    ]


def fact_checks(paths: WarehousePaths) -> list[TableCheck]:
    return [TableCheck("immigration_data", paths.fact, schemas.ARRIVALS_FACT)]


def check_dimensions(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    """Gate the two dimension tables; raises 'Loading dimension data failed'."""
    return check_tables(spark, dimension_checks(paths), DIMENSION_FAILURE)


def check_fact(spark: SparkSession, paths: WarehousePaths) -> DataFrame:
    """Gate the fact table; raises 'Loading fact data failed'. Run after `check_dimensions`."""
    return check_tables(spark, fact_checks(paths), FACT_FAILURE)


def build_star_schema(
    spark: SparkSession,
    arrivals: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    output_root: str,
    fact_partitions: Sequence[str] = DEFAULT_FACT_PARTITIONS,
) -> DataFrame:
    """Build and write states, temperatures and the arrivals fact, then gate them.

    States are written first and read back for the other two builds, which cuts
    their lineage and computes them once. Every table is overwritten, so a rerun
    after a stop replaces all output. Gates run on the written folders:
    temperatures, then states, then (only if both pass) the fact. Returns the
    report, one row per table.
    """
    paths = WarehousePaths(output_root.rstrip("/"))
    write_table(build_states(demographics).orderBy("state", "state_code"), paths.states)
    states = read_table(spark, paths.states, schemas.STATES)
    write_table(build_temperatures(temperatures, states), paths.temperatures, ["State", "year"])
    write_arrivals_fact(arrival_rows(arrivals, states), paths.fact, fact_partitions)
    dims = check_dimensions(spark, paths)
    fact = check_fact(spark, paths)
    return dims.unionByName(fact)


def _periods_filter(periods: Iterable[tuple[int, int]], year_col: str, month_col: str):
    cond = None
    for y, m in periods:
        c = (F.col(year_col) == y) & (F.col(month_col) == m)
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def _raw_periods_filter(periods: Iterable[tuple[int, int]]):
    """The same periods on raw doubles, as ranges that reach the Parquet scan."""
    cond = None
    for y, m in periods:
        c = (F.col("i94yr") >= y) & (F.col("i94yr") < y + 1) & (F.col("i94mon") >= m) & (F.col("i94mon") < m + 1)
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def refresh_arrival_months(
    spark: SparkSession,
    arrivals: DataFrame,
    states: DataFrame,
    fact_path: str,
    periods: Sequence[tuple[int, int]],
) -> DataFrame:
    """Rebuild the fact rows of `periods` and replace exactly those periods in `fact_path`.

    The fact folder must be laid out as arrival_year=/arrival_month=/state=. Each
    period's folder is overwritten as a whole, so a state left with no rows in a
    refreshed period keeps none, and other periods' files are not touched. New
    ids start at the folder's next free `person_id`, so ids stay unique across
    the folder. The rebuilt rows are staged once in the session's shared folder,
    partitioned by period, so each period's write reads only its own rows. The
    next free id comes from the marker the fact writers keep, so no scan of the
    fact is needed. Returns the folder's rows of the refreshed periods.
    """
    periods = sorted({(int(y), int(m)) for y, m in periods})
    root = fact_path.rstrip("/")
    layout = fact_layout(spark, root)
    if layout is not None and layout[:2] != ["arrival_year", "arrival_month"]:
        raise ValueError(
            f"{root} is partitioned by {layout}; refreshing months needs arrival_year, arrival_month first"
        )
    offset = next_person_id(spark, root)
    raw = arrivals.where(_raw_periods_filter(periods))
    rows = arrival_rows(raw, states).where(_periods_filter(periods, "arrival_year", "arrival_month"))
    rebuilt = with_person_id(rows.hint("rebalance", "arrival_year", "arrival_month", "state"), offset)
    staging = job_folder(spark, "refreshed_months", uuid.uuid4().hex)
    rebuilt.write.partitionBy("arrival_year", "arrival_month").parquet(staging)
    staged = spark.read.schema(rebuilt.schema).parquet(staging)
    top = staged.agg(F.max("person_id")).first()[0]
    if top is not None:
        record_next_person_id(spark, root, top + 1)
    for y, m in periods:
        part = staged.where((F.col("arrival_year") == y) & (F.col("arrival_month") == m))
        (
            part.drop("arrival_year", "arrival_month")
            .write.mode("overwrite")
            .partitionBy("state")
            .parquet(f"{root}/arrival_year={y}/arrival_month={m}")
        )
    refreshed = read_arrivals_fact(spark, root)
    return refreshed.where(_periods_filter(periods, "arrival_year", "arrival_month"))
