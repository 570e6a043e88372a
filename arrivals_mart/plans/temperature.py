"""Arrivals, stays and population against monthly temperature.

Arrivals are from 2016 and temperatures from 2012, so arrivals meet
temperatures on state code and calendar month, never on year. Both sides are
reduced first: the temperature dimension to one row per code and month, the
fact to one row per state and month (or finer). The joins then run on
aggregated rows, a few per state, and AQE broadcasts the smaller side by its
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.functions import days_in_month, guarded_correlation, guarded_slope, safe_ratio
from arrivals_mart.plans.fact_sql import with_warehouse
from arrivals_mart.plans.stays import completed_stay


def monthly_state_temperature(temperatures: DataFrame) -> DataFrame:
    """Mean temperature per state code and month over the readings kept.

    Readings without a code are left out; a repeated reading counts each time.
    """
    coded = temperatures.where(F.col("state_code").isNotNull())
    return coded.groupBy("state_code", "month").agg(
        F.avg("AverageTemperature").alias("temperature"),
        F.count("AverageTemperature").alias("readings"),
    )


def with_temperature(rows: DataFrame, monthly_temp: DataFrame, month_col: str) -> DataFrame:
    """Left join of per-state monthly rows to the temperature of their code and month."""
    temp = monthly_temp.select(
        F.col("state_code").alias("_t_code"), F.col("month").alias("_t_month"), "temperature"
    )
    cond = (F.col("state") == F.col("_t_code")) & (F.col(month_col) == F.col("_t_month"))
    return rows.join(temp, cond, "left").drop("_t_code", "_t_month")


def temperature_vs_arrivals(fact: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """Per state, correlation and slope of monthly arrivals (any year) on temperature."""
    per_month = fact.groupBy("state", "arrival_month").agg(F.count(F.lit(1)).alias("a"))
    pairs = with_temperature(per_month, monthly_temp, "arrival_month")
    t, a = F.col("temperature"), F.col("a").cast("double")
    return pairs.groupBy("state").agg(
        F.count(t).alias("months"),
        guarded_correlation(t, a).alias("correlation"),
        guarded_slope(a, t).alias("slope"),
    )


def temperature_vs_arrivals_by_gender(fact: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """Per state and gender, correlation of monthly arrivals with temperature."""
    per_month = fact.groupBy("state", "gender", "arrival_month").agg(F.count(F.lit(1)).alias("a"))
    pairs = with_temperature(per_month, monthly_temp, "arrival_month")
    t, a = F.col("temperature"), F.col("a").cast("double")
    return pairs.groupBy("state", "gender").agg(
        F.sum("a").alias("arrivals"),
        F.count(t).alias("months"),
        guarded_correlation(t, a).alias("correlation"),
    )


def temperature_vs_population(states: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Each states row with the mean 2012 temperature of its code and its populations."""
    mean_temp = (
        temperatures.where(F.col("state_code").isNotNull())
        .groupBy(F.col("state_code").alias("_code"))
        .agg(F.avg("AverageTemperature").alias("mean_temperature"))
    )
    joined = states.join(mean_temp, states["state_code"] == mean_temp["_code"], "left")
    return joined.select(
        "state",
        "state_code",
        "mean_temperature",
        "total_population",
        "total_male_population",
        "total_female_population",
    )


def stay_vs_temperature(fact: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """Completed stays and their mean per state and month, next to that month's temperature."""
    stay = completed_stay()
    per_month = (
        fact.where(F.col("arrival_month").isNotNull())
        .groupBy("state", "arrival_month")
        .agg(F.count(stay).alias("completed_stays"), F.avg(stay).alias("avg_stay"))
    )
    joined = with_temperature(per_month, monthly_temp, "arrival_month")
    return joined.select("state", "arrival_month", "temperature", "completed_stays", "avg_stay")


def stay_temperature_correlation(stay_rows: DataFrame) -> DataFrame:
    """Per state, correlation of monthly mean stay with temperature; months weigh the same."""
    t, s = F.col("temperature"), F.col("avg_stay")
    return stay_rows.groupBy("state").agg(
        F.count(F.when(t.isNotNull() & s.isNotNull(), 1)).alias("months"),
        guarded_correlation(t, s).alias("correlation"),
    )


def state_population(states: DataFrame) -> DataFrame:
    """Listed-city population per state code, summed over states rows sharing a code."""
    return states.groupBy(F.col("state_code").alias("_p_code")).agg(
        F.sum("total_population").alias("total_population")
    )


def arrival_rate_vs_temperature(fact: DataFrame, states: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """Arrivals per 100,000 listed residents by state and month, with that month's temperature.

    Rates are per state: neither the fact nor the states dimension keeps a city.
    """
    monthly = (
        fact.where(F.col("arrival_year").isNotNull() & F.col("arrival_month").isNotNull())
        .groupBy("state", "arrival_year", "arrival_month")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    with_temp = with_temperature(monthly, monthly_temp, "arrival_month")
    pop = state_population(states)
    joined = with_temp.join(pop, F.col("state") == F.col("_p_code"), "left")
    return joined.select(
        "state",
        "arrival_year",
        "arrival_month",
        "arrivals",
        "temperature",
        "total_population",
        safe_ratio(F.col("arrivals") * 100000, F.col("total_population")).alias("arrivals_per_100k"),
    )


def state_month_summary(fact: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """One row per state and month: arrivals, daily traffic, age, stays, business share, temperature."""
    stay = completed_stay()
    monthly = (
        fact.where(F.col("arrival_year").isNotNull() & F.col("arrival_month").isNotNull())
        .groupBy("state", "arrival_year", "arrival_month")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.avg("age").alias("avg_age"),
            F.count(stay).alias("completed_stays"),
            F.avg(stay).alias("avg_stay"),
            F.count(F.when(F.col("visa_categories") == "Business", 1)).alias("_business"),
        )
    )
    joined = with_temperature(monthly, monthly_temp, "arrival_month")
    return joined.select(
        "state",
        "arrival_year",
        "arrival_month",
        "arrivals",
        safe_ratio(F.col("arrivals"), days_in_month("arrival_year", "arrival_month")).alias("arrivals_per_day"),
        "avg_age",
        "completed_stays",
        "avg_stay",
        safe_ratio(F.col("_business"), F.col("arrivals")).alias("business_share"),
        "temperature",
    )


def unmatched_temperature_states(temperatures: DataFrame) -> DataFrame:
    """Temperature regions whose name matches no state, with their reading counts."""
    return (
        temperatures.where(F.col("state_code").isNull())
        .groupBy("State")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def _corr_sql(x: str, y: str) -> str:
    """Guarded sample correlation in DuckDB: NULL for < 2 pairs or a constant side."""
    return (
        f"CASE WHEN count({x}) FILTER (WHERE {y} IS NOT NULL) >= 2 "
        f"AND min({x}) FILTER (WHERE {y} IS NOT NULL) < max({x}) FILTER (WHERE {y} IS NOT NULL) "
        f"AND min({y}) FILTER (WHERE {x} IS NOT NULL) < max({y}) FILTER (WHERE {x} IS NOT NULL) "
        f"THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END"
    )


MONTHLY_STATE_TEMPERATURE_SQL = with_warehouse("SELECT * FROM mt")

TEMPERATURE_VS_ARRIVALS_SQL = with_warehouse(
    f"""
SELECT state, CAST(count(temperature) AS BIGINT) AS months,
       {_corr_sql("temperature", "a")} AS correlation,
       CASE WHEN count(temperature) >= 2 AND min(temperature) < max(temperature)
            THEN regr_slope(a, temperature) END AS slope
FROM (
  SELECT g.state, g.a, mt.temperature
  FROM (SELECT state, arrival_month, CAST(count(*) AS DOUBLE) AS a FROM f GROUP BY 1, 2) AS g
  LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
) AS p
GROUP BY state
"""
)

TEMPERATURE_VS_ARRIVALS_BY_GENDER_SQL = with_warehouse(
    f"""
SELECT state, gender, CAST(sum(a) AS BIGINT) AS arrivals, CAST(count(temperature) AS BIGINT) AS months,
       {_corr_sql("temperature", "a")} AS correlation
FROM (
  SELECT g.state, g.gender, g.a, mt.temperature
  FROM (SELECT state, gender, arrival_month, CAST(count(*) AS DOUBLE) AS a FROM f GROUP BY 1, 2, 3) AS g
  LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
) AS p
GROUP BY state, gender
"""
)

TEMPERATURE_VS_POPULATION_SQL = with_warehouse(
    """
SELECT s.state, s.state_code, m.mean_temperature, s.total_population, s.total_male_population,
       s.total_female_population
FROM s LEFT JOIN (
  SELECT state_code, avg(AverageTemperature) AS mean_temperature
  FROM t WHERE state_code IS NOT NULL GROUP BY state_code
) AS m ON m.state_code = s.state_code
"""
)

STAY_VS_TEMPERATURE_SQL = with_warehouse(
    """
SELECT g.state, g.arrival_month, mt.temperature, g.completed_stays, g.avg_stay
FROM (
  SELECT state, arrival_month,
         CAST(count(*) FILTER (WHERE stayed_days >= 0) AS BIGINT) AS completed_stays,
         avg(stayed_days) FILTER (WHERE stayed_days >= 0) AS avg_stay
  FROM f WHERE arrival_month IS NOT NULL GROUP BY 1, 2
) AS g
LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
"""
)

STAY_TEMPERATURE_CORRELATION_SQL = with_warehouse(
    f"""
SELECT state, CAST(count(*) FILTER (WHERE temperature IS NOT NULL AND avg_stay IS NOT NULL) AS BIGINT) AS months,
       {_corr_sql("temperature", "avg_stay")} AS correlation
FROM (
  SELECT g.state, mt.temperature, g.avg_stay
  FROM (
    SELECT state, arrival_month, avg(stayed_days) FILTER (WHERE stayed_days >= 0) AS avg_stay
    FROM f WHERE arrival_month IS NOT NULL GROUP BY 1, 2
  ) AS g
  LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
) AS p
GROUP BY state
"""
)

ARRIVAL_RATE_VS_TEMPERATURE_SQL = with_warehouse(
    """
SELECT g.state, g.arrival_year, g.arrival_month, g.arrivals, mt.temperature, p.total_population,
       CASE WHEN p.total_population = 0 THEN NULL
            ELSE CAST(g.arrivals AS DOUBLE) * 100000 / p.total_population END AS arrivals_per_100k
FROM (
  SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
  FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL GROUP BY 1, 2, 3
) AS g
LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
LEFT JOIN (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS total_population
           FROM s GROUP BY state_code) AS p ON p.state_code = g.state
"""
)

STATE_MONTH_SUMMARY_SQL = with_warehouse(
    """
SELECT g.state, g.arrival_year, g.arrival_month, g.arrivals,
       CAST(g.arrivals AS DOUBLE) / day(last_day(make_date(g.arrival_year, g.arrival_month, 1)))
         AS arrivals_per_day,
       g.avg_age, g.completed_stays, g.avg_stay, g.business_share, mt.temperature
FROM (
  SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals, avg(age) AS avg_age,
         CAST(count(*) FILTER (WHERE stayed_days >= 0) AS BIGINT) AS completed_stays,
         avg(stayed_days) FILTER (WHERE stayed_days >= 0) AS avg_stay,
         CAST(count(*) FILTER (WHERE visa_categories = 'Business') AS DOUBLE) / count(*) AS business_share
  FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL GROUP BY 1, 2, 3
) AS g
LEFT JOIN mt ON mt.state_code = g.state AND mt.month = g.arrival_month
"""
)

UNMATCHED_TEMPERATURE_STATES_SQL = with_warehouse(
    """
SELECT State, CAST(count(*) AS BIGINT) AS readings FROM t WHERE state_code IS NULL GROUP BY State
"""
)


def temperature_normals_by_state(readings: DataFrame) -> DataFrame:
    """Per United States region and calendar month: the mean of 1981 to 2010, and how far 2012 lies from it."""
    year = F.year("dt")
    rows = readings.where((F.col("Country") == "United States") & (year.between(1981, 2010) | (year == 2012))).distinct()
    usual, latest = (F.when(kept, F.col("AverageTemperature")) for kept in (year <= 2010, year == 2012))
    return rows.groupBy("State", F.month("dt").alias("month")).agg(
        F.avg(usual).alias("normal"),
        F.count(usual).alias("normal_readings"),
        F.avg(latest).alias("temperature_2012"),
        (F.avg(latest) - F.avg(usual)).alias("anomaly"),
    )


TEMPERATURE_NORMALS_BY_STATE_SQL = """
SELECT State, CAST(month(dt) AS INTEGER) AS month,
       avg(AverageTemperature) FILTER (year(dt) <= 2010) AS normal,
       count(AverageTemperature) FILTER (year(dt) <= 2010) AS normal_readings,
       avg(AverageTemperature) FILTER (year(dt) = 2012) AS temperature_2012,
       avg(AverageTemperature) FILTER (year(dt) = 2012) - avg(AverageTemperature) FILTER (year(dt) <= 2010) AS anomaly
FROM (SELECT DISTINCT * FROM state_temperatures) AS r
WHERE Country = 'United States' AND (year(dt) BETWEEN 1981 AND 2010 OR year(dt) = 2012)
GROUP BY 1, 2
"""
