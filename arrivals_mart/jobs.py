"""Runnable jobs: each takes a Spark session and the folder holding the raw
tables (`arrivals.parquet`, `city_demographics.parquet`,
`state_temperatures.parquet`) and returns its result as a DataFrame.

Jobs that write tables put them under the session's shared checkpoint folder
(see `arrivals_mart.workspace`), in a folder named after the job and the input
folder, and overwrite it on every run. Jobs that merge into what is there start
each run in a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_mart import schemas
from arrivals_mart.operators import dimensions, facts, history, revisions
from arrivals_mart.operators.quality import DIMENSION_FAILURE, FACT_FAILURE, TableCheck, check_tables
from arrivals_mart.plans import (
    clustered_fact,
    cube,
    deliveries,
    demographics,
    fact_changes,
    fact_sql,
    file_profile,
    mix,
    monthly,
    peaks,
    records,
    recovered_states,
    reports,
    seasons,
    stay_model,
    stays,
    temperature,
    temperature_effect,
    travel,
    warehouse,
)
from arrivals_mart.sources import json_lines, parquet_tables, tables
from arrivals_mart.workspace import input_name, job_folder

REFRESH_PERIODS = ((2016, 4), (2016, 7))


def _folder(spark: SparkSession, job: str, root: str) -> str:
    return job_folder(spark, job, input_name(root))


def states_of(spark: SparkSession, root: str) -> DataFrame:
    """States dimension built from the demographics table."""
    return dimensions.build_states(tables.read_demographics(spark, root))


def fact_of(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals fact built from the raw tables (not written)."""
    return facts.build_arrivals_fact(tables.read_arrivals(spark, root), states_of(spark, root))


def temperatures_of(spark: SparkSession, root: str) -> DataFrame:
    """Temperature dimension built from the raw tables (not written)."""
    return dimensions.build_temperatures(tables.read_temperatures(spark, root), states_of(spark, root))


def monthly_temperature_of(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per state code and month."""
    return temperature.monthly_state_temperature(temperatures_of(spark, root))


# Table builders -----------------------------------------------------------


def build_states_dimension(spark: SparkSession, root: str) -> DataFrame:
    """States dimension, written as unpartitioned Parquet and read back."""
    path = _folder(spark, "states_dimension", root)
    parquet_tables.write_table(states_of(spark, root).orderBy("state", "state_code"), path)
    return parquet_tables.read_table(spark, path, schemas.STATES)


def build_states_all_cities(spark: SparkSession, root: str) -> DataFrame:
    """States dimension counting every listed city once."""
    return dimensions.build_states_all_cities(tables.read_demographics(spark, root))


def build_temperature_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Temperature dimension, written partitioned by State and year and read back."""
    path = _folder(spark, "temperature_dimension", root)
    parquet_tables.write_table(temperatures_of(spark, root), path, ["State", "year"])
    return parquet_tables.read_table(spark, path, schemas.TEMPERATURES).select(*schemas.TEMPERATURES.names)


def build_arrivals_fact(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals fact, written partitioned by state and arrival_month and read back."""
    path = _folder(spark, "arrivals_fact", root)
    rows = facts.arrival_rows(tables.read_arrivals(spark, root), states_of(spark, root))
    facts.write_arrivals_fact(rows, path)
    return parquet_tables.read_arrivals_fact(spark, path)


def build_arrivals_fact_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals fact without merging, written partitioned and read back."""
    path = _folder(spark, "arrivals_fact_all_rows", root)
    rows = facts.arrival_rows(tables.read_arrivals(spark, root), states_of(spark, root), dedupe=False)
    facts.write_arrivals_fact(rows, path)
    return parquet_tables.read_arrivals_fact(spark, path)


def stable_arrival_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a content-derived key that is the same in every run."""
    return facts.stable_arrival_rows(tables.read_arrivals(spark, root), states_of(spark, root))


def star_schema_folder(spark: SparkSession, root: str) -> str:
    """The output root `build_star_schema` writes the warehouse of `root` to."""
    return _folder(spark, "star_schema", root)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and gate the whole star schema; returns the quality report."""
    return warehouse.build_star_schema(
        spark,
        tables.read_arrivals(spark, root),
        tables.read_demographics(spark, root),
        tables.read_temperatures(spark, root),
        star_schema_folder(spark, root),
    )


def publish_warehouse_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build and check the warehouse, then publish the answers to its documented questions."""
    folder = _folder(spark, "published_warehouse", root)
    return reports.publish_warehouse(
        spark,
        tables.read_arrivals(spark, root),
        tables.read_demographics(spark, root),
        tables.read_temperatures(spark, root),
        f"{folder}/warehouse",
        f"{folder}/reports",
    )


def _written_warehouse(spark: SparkSession, root: str, job: str, with_fact: bool = True) -> warehouse.WarehousePaths:
    """Write the dimension tables, and the fact if asked (no gates), under the job's
    folder; return their paths."""
    paths = warehouse.WarehousePaths(_folder(spark, job, root))
    parquet_tables.write_table(states_of(spark, root).orderBy("state", "state_code"), paths.states)
    states = parquet_tables.read_table(spark, paths.states, schemas.STATES)
    temps = dimensions.build_temperatures(tables.read_temperatures(spark, root), states)
    parquet_tables.write_table(temps, paths.temperatures, ["State", "year"])
    if with_fact:
        facts.write_arrivals_fact(facts.arrival_rows(tables.read_arrivals(spark, root), states), paths.fact)
    return paths


def _report_sql(*tables_and_ctes: tuple[str, str]) -> str:
    parts = [
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) > 0 AS passed FROM {cte}"
        for name, cte in tables_and_ctes
    ]
    return fact_sql.with_warehouse("\nUNION ALL\n".join(parts))


CHECK_DIMENSION_TABLES_SQL = _report_sql(("temperature_us_states", "t"), ("us_states", "s"))
CHECK_FACT_TABLE_SQL = _report_sql(("immigration_data", "f"))
BUILD_STAR_SCHEMA_SQL = _report_sql(("temperature_us_states", "t"), ("us_states", "s"), ("immigration_data", "f"))


def check_dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    """Gate the written temperature and states tables."""
    paths = _written_warehouse(spark, root, "dimension_gate", with_fact=False)
    return check_tables(spark, warehouse.dimension_checks(paths), DIMENSION_FAILURE)


def check_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Gate the written fact, after the dimension gate has passed."""
    paths = _written_warehouse(spark, root, "fact_gate")
    check_tables(spark, warehouse.dimension_checks(paths), DIMENSION_FAILURE)
    return check_tables(spark, [TableCheck("immigration_data", paths.fact, schemas.ARRIVALS_FACT)], FACT_FAILURE)


def refresh_arrival_months(spark: SparkSession, root: str) -> DataFrame:
    """Build a month-partitioned fact, then rebuild April and July 2016 in place."""
    path = _folder(spark, "refreshable_fact", root)
    arrivals = tables.read_arrivals(spark, root)
    states = states_of(spark, root)
    facts.write_arrivals_fact(facts.arrival_rows(arrivals, states), path, warehouse.REFRESHABLE_FACT_PARTITIONS)
    return warehouse.refresh_arrival_months(spark, arrivals, states, path, REFRESH_PERIODS)


def read_arrivals_fact_folder(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact, then read its folder back with the declared schema."""
    path = _folder(spark, "fact_folder", root)
    facts.write_fact_table(fact_of(spark, root), path)
    return parquet_tables.read_arrivals_fact(spark, path)


EXPORT_ARRIVALS_JSON_SQL = "SELECT * FROM arrivals"


def export_arrivals_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw records as JSON Lines, one folder per source file, and read them back."""
    path = _folder(spark, "arrivals_json", root)
    json_lines.write_arrival_json(tables.read_arrivals(spark, root), path)
    return json_lines.read_arrival_json(spark, path, schemas.RAW_ARRIVALS)


MERGE_ARRIVAL_REVISIONS_SQL = fact_sql.LATEST_RECORDS_SQL


def merge_arrival_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert first deliveries, then re-deliveries, into a new curated record table."""
    path = job_folder(spark, "arrival_records", input_name(root), uuid.uuid4().hex)
    arrivals = tables.read_arrivals(spark, root)
    redelivered = F.col("source_file").endswith("_r1")
    revisions.upsert_records(spark, arrivals.where(~redelivered), path)
    revisions.upsert_records(spark, arrivals.where(redelivered), path)
    return revisions.read_records(spark, path)


def build_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each record: first files, then re-deliveries, added to a new history table."""
    path = job_folder(spark, "record_history", input_name(root), uuid.uuid4().hex)
    arrivals = tables.read_arrivals(spark, root)
    redelivered = F.col("source_file").endswith("_r1")
    history.add_to_history(spark, arrivals.where(~redelivered), path)
    history.add_to_history(spark, arrivals.where(redelivered), path)
    return history.read_history(spark, path)


def recover_destination_states(spark: SparkSession, root: str) -> DataFrame:
    """The state of air arrivals whose destination code is misspelled or missing."""
    latest = revisions.latest_revisions(tables.read_arrivals(spark, root))
    return recovered_states.recover_destination_states(latest, states_of(spark, root))


#: The fact over the record table, without its ids.
APPLY_MONTHLY_DELIVERIES_SQL = (
    f"WITH s AS ({fact_sql.STATES_SQL}),\n"
    f"accepted AS ({fact_sql.accepted_records_sql(f'({fact_sql.LATEST_RECORDS_SQL}) AS latest')})\n"
    f"{fact_sql.FACT_ROWS_SQL}"
)


def apply_monthly_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the first files, then the re-delivered ones, to a new store; returns its arrivals fact."""
    store = deliveries.DeliveryStore(job_folder(spark, "deliveries_store", input_name(root), uuid.uuid4().hex))
    arrivals, states = tables.read_arrivals(spark, root), states_of(spark, root)
    redelivered = F.col("source_file").endswith("_r1")
    for delivery in (arrivals.where(~redelivered), arrivals.where(redelivered)):
        deliveries.apply_delivery(spark, delivery, states, store.root)
    return parquet_tables.read_arrivals_fact(spark, store.fact)


def fact_changes_after_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What re-delivered files change in the arrivals fact, per state and month."""
    arrivals, states = tables.read_arrivals(spark, root), states_of(spark, root)
    old = facts.arrival_rows(arrivals.where(~F.col("source_file").endswith("_r1")), states)
    new = facts.arrival_rows(revisions.latest_revisions(arrivals), states)
    return fact_changes.fact_changes(old, new)


def predict_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Expected length of stay of every dated air arrival, learned from completed stays."""
    latest = revisions.latest_revisions(tables.read_arrivals(spark, root))
    return stay_model.predict_length_of_stay(latest, states_of(spark, root))


def profile_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and extreme values of every column of every delivered file."""
    return file_profile.profile_files(tables.read_arrivals(spark, root))


def cluster_fact_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy the written fact to files that filters on state, date or visa category can skip; report what they read."""
    return clustered_fact.cluster_fact(spark, build_arrivals_fact(spark, root), _folder(spark, "clustered_fact", root))


def arrival_rejection_report(spark: SparkSession, root: str) -> DataFrame:
    """Count raw records by the first rule that rejects them; quarantine the rejected ones."""
    path = _folder(spark, "rejected_arrivals", root)
    return records.quarantine_rejected(spark, tables.read_arrivals(spark, root), states_of(spark, root), path)


# Queries over the fact ---------------------------------------------------


def monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per state, year and month; a NULL year or month is its own group."""
    return monthly.monthly_arrivals(fact_of(spark, root))


def monthly_arrivals_given_states(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per year and month of Florida, New York and Hawaii (codes compared exactly)."""
    return monthly.monthly_arrivals(fact_of(spark, root), monthly.GIVEN_STATES)


def average_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per calendar day of each state's year and month (29 days for Feb 2016)."""
    return monthly.average_daily_traffic(fact_of(spark, root))


def average_age_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the non-NULL ages per state, year and month, ages used as given."""
    return monthly.average_age_by_month(fact_of(spark, root))


def cumulative_arrivals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each state's monthly arrivals through each year."""
    return monthly.cumulative_arrivals(fact_of(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly arrivals against the calendar month just before."""
    return monthly.month_over_month_change(fact_of(spark, root))


def state_share_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Each state's share of all arrivals of each recorded month."""
    return monthly.state_share_of_month(fact_of(spark, root))


def arrival_month_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-filed records: dated rows whose arrival date lies outside their file's month."""
    return monthly.arrival_month_mismatch(fact_of(spark, root))


def arrivals_cube(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, mean age and mean stay for every combination of period, state, visa category and gender."""
    return cube.arrivals_cube(fact_of(spark, root))


def visa_mix(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and share per visa category, over the whole fact."""
    return mix.visa_mix(fact_of(spark, root))


def visa_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Visa category mix within each state."""
    return mix.visa_mix_by_state(fact_of(spark, root))


def visa_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Visa category mix in each recorded year and month."""
    return mix.visa_mix_by_month(fact_of(spark, root))


def top_states_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """For each visa category, the `k` states with most arrivals; ties by state code."""
    return mix.top_states_by_visa(fact_of(spark, root))


def gender_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals by gender within each state; values compare exactly, NULL is a group."""
    return mix.gender_mix_by_state(fact_of(spark, root))


def age_distribution_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per state by ten-year age band (-1 for negative, 120 for 120 and up)."""
    return mix.age_distribution_by_state(fact_of(spark, root))


def arrivals_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Dated arrivals per state and ISO weekday (1 Monday .. 7 Sunday), with shares."""
    return mix.arrivals_by_weekday(fact_of(spark, root))


def average_stay_by_state_and_visa(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, completed stays, their mean and longest per state and visa category."""
    return stays.average_stay_by_state_and_visa(fact_of(spark, root))


def average_age_by_state_and_visa(spark: SparkSession, root: str) -> DataFrame:
    """Mean non-NULL age per state and visa category, implausible ages included."""
    return stays.average_age_by_state_and_visa(fact_of(spark, root))


def completed_stay_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each state's arrivals with a recorded departure."""
    return stays.completed_stay_rate(fact_of(spark, root))


def negative_stay_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per state whose departure lies before the arrival; the fact keeps them."""
    return stays.negative_stay_report(fact_of(spark, root))


def approx_median_stay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median of completed stays per state."""
    return stays.approx_median_stay_by_state(fact_of(spark, root))


def approx_age_quartiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate quartiles of non-NULL ages per state."""
    return stays.approx_age_quartiles_by_state(fact_of(spark, root))


def top_visited_states(spark: SparkSession, root: str) -> DataFrame:
    """The `k` state codes with most arrivals, with their name from the states dimension."""
    return peaks.top_visited_states(fact_of(spark, root), states_of(spark, root))


def peak_arrival_months(spark: SparkSession, root: str) -> DataFrame:
    """The three calendar months (by arrival date) with most arrivals over all states."""
    return peaks.peak_periods(fact_of(spark, root), "month", 3)


def peak_arrival_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten days with most arrivals over all states."""
    return peaks.peak_periods(fact_of(spark, root), "day", 10)


def peak_arrival_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The five ISO weeks (starting Monday) with most arrivals over all states."""
    return peaks.peak_periods(fact_of(spark, root), "week", 5)


def peak_months_per_state(spark: SparkSession, root: str) -> DataFrame:
    """For each state, its `k` calendar months (by arrival date) with most arrivals."""
    return peaks.peak_months_per_state(fact_of(spark, root))


def arrival_seasons_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each state's seasons of steady arrivals, with its peak season."""
    return seasons.arrival_seasons(fact_of(spark, root))


# Temperature and population ------------------------------------------------


def monthly_state_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean 2012 temperature per state code and month, and its number of readings."""
    return monthly_temperature_of(spark, root)


def temperature_vs_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per state, correlation and slope of monthly arrivals (any year) on temperature."""
    return temperature.temperature_vs_arrivals(fact_of(spark, root), monthly_temperature_of(spark, root))


def temperature_vs_arrivals_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per state and gender, correlation of monthly arrivals with temperature."""
    return temperature.temperature_vs_arrivals_by_gender(fact_of(spark, root), monthly_temperature_of(spark, root))


def temperature_effect_without_season(spark: SparkSession, root: str) -> DataFrame:
    """What temperature itself does to arrivals and stays, apart from season and state."""
    return temperature_effect.temperature_effect(fact_of(spark, root), monthly_temperature_of(spark, root))


def temperature_vs_population(spark: SparkSession, root: str) -> DataFrame:
    """Each states row with the mean 2012 temperature of its code and its populations."""
    return temperature.temperature_vs_population(states_of(spark, root), temperatures_of(spark, root))


def stay_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays and their mean per state and month, next to that month's temperature."""
    return temperature.stay_vs_temperature(fact_of(spark, root), monthly_temperature_of(spark, root))


def stay_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per state, correlation of monthly mean stay with temperature; months weigh the same."""
    return temperature.stay_temperature_correlation(stay_vs_temperature(spark, root))


def arrival_rate_vs_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per 100,000 listed residents by state and month, with that month's temperature."""
    return temperature.arrival_rate_vs_temperature(
        fact_of(spark, root), states_of(spark, root), monthly_temperature_of(spark, root)
    )


def state_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per state and month: arrivals, daily traffic, age, stays, business share, temperature."""
    return temperature.state_month_summary(fact_of(spark, root), monthly_temperature_of(spark, root))


def unmatched_temperature_states(spark: SparkSession, root: str) -> DataFrame:
    """Temperature regions whose name matches no state, with their reading counts."""
    return temperature.unmatched_temperature_states(temperatures_of(spark, root))


def arrival_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per 100,000 residents of each port city and month, with temperature and their correlation."""
    return travel.arrival_rate_by_city(
        arrivals_by_port_city(spark, root), tables.read_demographics(spark, root), monthly_temperature_of(spark, root)
    )


def temperature_normals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """How far 2012 lies from each region's 30-year normal, by calendar month."""
    return temperature.temperature_normals_by_state(tables.read_temperatures(spark, root))


def arrivals_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per 1,000 residents of the listed cities, per state code."""
    return demographics.arrivals_per_capita(fact_of(spark, root), states_of(spark, root))


def foreign_born_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of foreign-born residents of the listed cities, per states row."""
    return demographics.foreign_born_share(states_of(spark, root))


def states_without_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """States rows whose code has no fact row at all (an anti join on the code)."""
    return demographics.states_without_arrivals(states_of(spark, root), fact_of(spark, root))


def race_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Residents and cities per state code and race group, with the group's share."""
    return demographics.race_mix_by_state(tables.read_demographics(spark, root))


# Raw-record reports ----------------------------------------------------------


def duplicate_collapse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per state: accepted records, fact rows after merging, and how many merged away."""
    return records.duplicate_collapse_report(tables.read_arrivals(spark, root), states_of(spark, root))


def arrivals_by_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Raw records to known states per travel mode, with each mode's share of the state."""
    return records.arrivals_by_travel_mode(tables.read_arrivals(spark, root), states_of(spark, root))


def distinct_travellers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records and exact distinct admission numbers per state."""
    return records.distinct_travellers_by_state(tables.read_arrivals(spark, root), states_of(spark, root))


def approx_distinct_travellers(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records and a HyperLogLog++ estimate of distinct admission numbers per state."""
    return records.approx_distinct_travellers(tables.read_arrivals(spark, root), states_of(spark, root))


def visa_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per detailed visa type (B1, B2, WT, F1, ...), with each type's share."""
    return records.visa_type_mix(tables.read_arrivals(spark, root), states_of(spark, root))


def repeat_visitors_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state: travellers (admission numbers) and those arriving on two or more days."""
    return records.repeat_visitors_by_state(tables.read_arrivals(spark, root), states_of(spark, root))


def stay_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Completed stays per state and length band, with the band's share of the state's stays."""
    return stays.stay_length_distribution(fact_of(spark, root))


def arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records per port of entry and recorded month, with the port's share of the month."""
    return records.arrivals_by_port(tables.read_arrivals(spark, root), states_of(spark, root))


def arrivals_by_port_city(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port city and recorded month, with the city's share of the month."""
    return travel.arrivals_by_port_city(
        tables.read_arrivals(spark, root), states_of(spark, root), tables.read_port_cities(spark, root)
    )


def entry_states_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """For each destination state, the states whose ports its travellers enter through."""
    return travel.entry_states_by_destination(
        tables.read_arrivals(spark, root), states_of(spark, root), tables.read_port_cities(spark, root)
    )


def travellers_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Travellers in each state on each day, with those arriving and departing."""
    return travel.travellers_present_by_day(tables.read_arrivals(spark, root), states_of(spark, root))


def repeat_visit_flows(spark: SparkSession, root: str) -> DataFrame:
    """Where returning travellers go next, with the time between visits."""
    return travel.repeat_visit_flows(tables.read_arrivals(spark, root), states_of(spark, root))
