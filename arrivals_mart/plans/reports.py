"""Publish reports from a written warehouse.

The fact is built once per refresh (`warehouse.build_star_schema`); reports
then read the written Parquet tables, so each one scans only the columns it
uses and a state or month filter prunes partition folders, instead of
rebuilding the fact from the raw records.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from arrivals_mart import schemas
from arrivals_mart.plans import demographics, mix, monthly, peaks, stays, temperature
from arrivals_mart.plans.warehouse import WarehousePaths, build_star_schema
from arrivals_mart.sources.parquet_tables import read_arrivals_fact, read_table, write_table
from arrivals_mart.workspace import job_folder


class Warehouse:
    """The three written tables of an output root, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        paths = WarehousePaths(root.rstrip("/"))
        self.fact = read_arrivals_fact(spark, paths.fact)
        self.states = read_table(spark, paths.states, schemas.STATES)
        self.temperatures = read_table(spark, paths.temperatures, schemas.TEMPERATURES).select(
            *schemas.TEMPERATURES.names
        )

    @property
    def monthly_temperature(self) -> DataFrame:
        return temperature.monthly_state_temperature(self.temperatures)

    def register_views(self) -> list[str]:
        """Register the tables as session temp views for SQL: `immigration_data`,
        `us_states` and `temperature_us_states`. Returns the view names."""
        views = {"immigration_data": self.fact, "us_states": self.states, "temperature_us_states": self.temperatures}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "monthly_arrivals": lambda w: monthly.monthly_arrivals(w.fact),
    "monthly_arrivals_given_states": lambda w: monthly.monthly_arrivals(w.fact, monthly.GIVEN_STATES),
    "cumulative_arrivals_by_state": lambda w: monthly.cumulative_arrivals(w.fact),
    "arrival_month_mismatch_report": lambda w: monthly.arrival_month_mismatch(w.fact),
    "average_daily_traffic": lambda w: monthly.average_daily_traffic(w.fact),
    "average_age_by_month": lambda w: monthly.average_age_by_month(w.fact),
    "month_over_month_change": lambda w: monthly.month_over_month_change(w.fact),
    "state_share_of_month": lambda w: monthly.state_share_of_month(w.fact),
    "visa_mix": lambda w: mix.visa_mix(w.fact),
    "top_states_by_visa": lambda w: mix.top_states_by_visa(w.fact),
    "arrivals_by_weekday": lambda w: mix.arrivals_by_weekday(w.fact),
    "visa_mix_by_state": lambda w: mix.visa_mix_by_state(w.fact),
    "visa_mix_by_month": lambda w: mix.visa_mix_by_month(w.fact),
    "gender_mix_by_state": lambda w: mix.gender_mix_by_state(w.fact),
    "age_distribution_by_state": lambda w: mix.age_distribution_by_state(w.fact),
    "average_stay_by_state_and_visa": lambda w: stays.average_stay_by_state_and_visa(w.fact),
    "average_age_by_state_and_visa": lambda w: stays.average_age_by_state_and_visa(w.fact),
    "completed_stay_rate": lambda w: stays.completed_stay_rate(w.fact),
    "negative_stay_report": lambda w: stays.negative_stay_report(w.fact),
    "approx_median_stay_by_state": lambda w: stays.approx_median_stay_by_state(w.fact),
    "approx_age_quartiles_by_state": lambda w: stays.approx_age_quartiles_by_state(w.fact),
    "stay_length_distribution": lambda w: stays.stay_length_distribution(w.fact),
    "top_visited_states": lambda w: peaks.top_visited_states(w.fact, w.states),
    "peak_arrival_months": lambda w: peaks.peak_periods(w.fact, "month", 3),
    "peak_arrival_days": lambda w: peaks.peak_periods(w.fact, "day", 10),
    "peak_arrival_weeks": lambda w: peaks.peak_periods(w.fact, "week", 5),
    "peak_months_per_state": lambda w: peaks.peak_months_per_state(w.fact),
    "state_month_summary": lambda w: temperature.state_month_summary(w.fact, w.monthly_temperature),
    "temperature_vs_arrivals": lambda w: temperature.temperature_vs_arrivals(w.fact, w.monthly_temperature),
    "temperature_vs_arrivals_by_gender": lambda w: temperature.temperature_vs_arrivals_by_gender(
        w.fact, w.monthly_temperature
    ),
    "temperature_vs_population": lambda w: temperature.temperature_vs_population(w.states, w.temperatures),
    "stay_vs_temperature": lambda w: temperature.stay_vs_temperature(w.fact, w.monthly_temperature),
    "stay_temperature_correlation": lambda w: temperature.stay_temperature_correlation(
        temperature.stay_vs_temperature(w.fact, w.monthly_temperature)
    ),
    "arrival_rate_vs_temperature": lambda w: temperature.arrival_rate_vs_temperature(
        w.fact, w.states, w.monthly_temperature
    ),
    "arrivals_per_capita": lambda w: demographics.arrivals_per_capita(w.fact, w.states),
    "states_without_arrivals": lambda w: demographics.states_without_arrivals(w.states, w.fact),
}


#: The questions that the warehouse is built to answer.
ANSWERS = (
    "monthly_arrivals",
    "average_daily_traffic",
    "average_age_by_month",
    "top_visited_states",
    "peak_arrival_months",
    "temperature_vs_arrivals",
    "temperature_vs_population",
    "temperature_vs_arrivals_by_gender",
    "visa_mix",
    "stay_vs_temperature",
    "arrival_rate_vs_temperature",
)


def publish_reports(
    spark: SparkSession, warehouse_root: str, reports_root: str, names: Iterable[str] | None = None
) -> list[str]:
    """Compute the named reports (all by default) from the written warehouse and
    write each as Parquet under `reports_root/<name>`, replacing earlier output.

    All reports are first computed into a new folder under the session's shared
    checkpoint folder. So if one of them fails, none of the earlier reports has
    been touched. A run that stops while the new ones are put in place can be
    repeated. Returns the names written."""
    chosen = list(REPORTS) if names is None else list(names)
    unknown = sorted(set(chosen) - set(REPORTS))
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    tables = Warehouse(spark, warehouse_root)
    staged = job_folder(spark, "staged_reports", uuid.uuid4().hex)
    schemas_of = {}
    for name in chosen:
        report = REPORTS[name](tables)
        schemas_of[name] = report.schema
        write_table(report, f"{staged}/{name}")
    for name in chosen:
        write_table(read_table(spark, f"{staged}/{name}", schemas_of[name]), f"{reports_root.rstrip('/')}/{name}")
    return chosen


def publish_warehouse(
    spark: SparkSession,
    arrivals: DataFrame,
    demographics_sheet: DataFrame,
    temperatures: DataFrame,
    warehouse_root: str,
    reports_root: str,
    names: Iterable[str] = ANSWERS,
) -> DataFrame:
    """Build and check the warehouse, then publish reports from its written tables alone.

    A failed check raises its error before any report is touched. Returns `report` and `row_count`, the
    rows read back from each written report; a report without rows counts 0.
    """
    build_star_schema(spark, arrivals, demographics_sheet, temperatures, warehouse_root)
    published = publish_reports(spark, warehouse_root, reports_root, names)
    rows = [(name, spark.read.parquet(f"{reports_root.rstrip('/')}/{name}").count()) for name in published]
    return spark.createDataFrame(rows, "report string, row_count long")
