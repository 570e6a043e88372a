"""The states and temperature dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

POPULATION_COLUMNS = ["male_population", "female_population", "total_population", "foreign_born"]
STATE_TOTALS = {
    "male_population": "total_male_population",
    "female_population": "total_female_population",
    "total_population": "total_population",
    "foreign_born": "total_foreign_born",
}


def _state_sums(rows: DataFrame) -> DataFrame:
    filled = rows.fillna(0, subset=POPULATION_COLUMNS)
    return filled.groupBy("state", "state_code").agg(
        *[F.sum(src).cast("bigint").alias(dst) for src, dst in STATE_TOTALS.items()]
    )


def build_states(demographics: DataFrame, city_row: str | None = "White") -> DataFrame:
    """One row per (state, state_code) with population sums over listed cities.

    The demographics file repeats city-wide counts on every race row of a city.
    Keeping only rows of race `city_row` picks one row per city; cities without
    such a row, and states left with none, are absent. With `city_row=None`
    every distinct city row counts once (see `build_states_all_cities`). NULL
    counts add 0, and names and codes compare exactly.
    """
    if city_row is None:
        return build_states_all_cities(demographics)
    return _state_sums(demographics.where(F.col("race") == F.lit(city_row)))


def build_states_all_cities(demographics: DataFrame) -> DataFrame:
    """Like `build_states`, counting every listed city once, whatever races it lists.

    Each distinct (city, state, state_code, four counts) combination counts once,
    so a city's race rows do not multiply its population.
    """
    keys = ["city", "state", "state_code", *POPULATION_COLUMNS]
    cities = demographics.fillna(0, subset=POPULATION_COLUMNS).select(*keys).distinct()
    return _state_sums(cities)


def build_temperatures(
    readings: DataFrame,
    states: DataFrame,
    year: int = 2012,
    country: str = "United States",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Monthly readings of one year and country, with each state's code attached.

    The year is a half-open date range so the filter reaches the Parquet scan.
    A reading whose name matches no state keeps a NULL code; one matching
    several states rows appears once per match. Names compare exactly.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    kept = readings.where((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(end))).where(
        F.col("Country") == F.lit(country)
    )
    projected = kept.select(
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        "AverageTemperature",
        "State",
    )
    lookup = bounded_broadcast(
        states.select(F.col("state").alias("_state_name"), "state_code"), max_broadcast_rows
    )
    joined = projected.join(lookup, projected["State"] == lookup["_state_name"], "left")
    return joined.select("year", "month", "AverageTemperature", "State", "state_code")
