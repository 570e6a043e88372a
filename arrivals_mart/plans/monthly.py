"""Arrivals by state and month: totals, daily traffic, age, running totals,
month-over-month change, shares and late-filed records.

All of these aggregate the fact first (a partial aggregate on the map side, so
only one row per state and month per task crosses the shuffle) and then work
on the aggregated rows, which number states x months whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import days_in_month, safe_ratio
from arrivals_mart.plans.fact_sql import with_warehouse

MONTH_KEYS = ["state", "arrival_year", "arrival_month"]
#: The states that the report on given states answers for.
GIVEN_STATES = ("FL", "NY", "HI")


def monthly_arrivals(fact: DataFrame, only_states: Sequence[str] | None = None) -> DataFrame:
    """Fact rows per state, year and month; a NULL year or month is its own group.

    `only_states` keeps the listed codes, compared exactly; on a fact read from
    its Parquet folder the filter prunes partitions.
    """
    return _only(fact, only_states).groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("arrivals"))


def _dated_months(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("arrival_year").isNotNull() & F.col("arrival_month").isNotNull())


def _only(fact: DataFrame, only_states: Sequence[str] | None) -> DataFrame:
    return fact if only_states is None else fact.where(F.col("state").isin(list(only_states)))


def average_daily_traffic(fact: DataFrame, only_states: Sequence[str] | None = None) -> DataFrame:
    """Arrivals per calendar day of each state's year and month (29 days for Feb 2016)."""
    monthly = monthly_arrivals(_dated_months(_only(fact, only_states)))
    days = days_in_month("arrival_year", "arrival_month")
    return monthly.select(
        *MONTH_KEYS,
        "arrivals",
        days.alias("days_in_month"),
        safe_ratio(F.col("arrivals"), days).alias("arrivals_per_day"),
    )


def average_age_by_month(fact: DataFrame, only_states: Sequence[str] | None = None) -> DataFrame:
    """Mean of the non-NULL ages per state, year and month, ages used as given."""
    return _only(fact, only_states).groupBy(*MONTH_KEYS).agg(
        F.avg("age").alias("avg_age"),
        F.count("age").alias("aged"),
    )


def cumulative_arrivals(fact: DataFrame) -> DataFrame:
    """Running total of each state's monthly arrivals through each year."""
    monthly = monthly_arrivals(_dated_months(fact))
    upto = (
        Window.partitionBy("state", "arrival_year")
        .orderBy("arrival_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("cumulative_arrivals", F.sum("arrivals").over(upto))


def month_over_month_change(fact: DataFrame) -> DataFrame:
    """Each state's monthly arrivals against the calendar month just before.

    The previous month counts only if it is exactly one month earlier, so a gap
    gives NULL, and January compares with December of the year before.
    """
    monthly = monthly_arrivals(_dated_months(fact))
    index = F.col("arrival_year") * 12 + F.col("arrival_month")
    by_state = Window.partitionBy("state").orderBy("arrival_year", "arrival_month")
    with_prev = monthly.withColumns(
        {"_index": index, "_prev_index": F.lag(index).over(by_state), "_prev": F.lag("arrivals").over(by_state)}
    )
    previous = F.when(F.col("_prev_index") == F.col("_index") - 1, F.col("_prev"))
    change = F.col("arrivals") - F.col("previous_arrivals")
    return (
        with_prev.withColumn("previous_arrivals", previous)
        .withColumn("change", change)
        .select(
            *MONTH_KEYS,
            "arrivals",
            "previous_arrivals",
            "change",
            safe_ratio(F.col("change"), F.col("previous_arrivals")).alias("change_ratio"),
        )
    )


def state_share_of_month(fact: DataFrame) -> DataFrame:
    """Each state's share of all arrivals of each recorded month."""
    monthly = monthly_arrivals(_dated_months(fact))
    month = Window.partitionBy("arrival_year", "arrival_month")
    return monthly.select(
        "arrival_year",
        "arrival_month",
        "state",
        "arrivals",
        F.sum("arrivals").over(month).alias("month_total"),
    ).withColumn("share", safe_ratio(F.col("arrivals"), F.col("month_total")))


def arrival_month_mismatch(fact: DataFrame) -> DataFrame:
    """Late-filed records: dated rows whose arrival date lies outside their file's month.

    A NULL recorded year or month always counts as different.
    """
    dated = F.col("arrival_date").isNotNull()
    differs = (
        F.col("arrival_year").isNull()
        | F.col("arrival_month").isNull()
        | (F.year("arrival_date") != F.col("arrival_year"))
        | (F.month("arrival_date") != F.col("arrival_month"))
    )
    counts = fact.groupBy("arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(dated, 1)).alias("dated"),
        F.count(F.when(dated & differs, 1)).alias("mismatched"),
    )
    return counts.withColumn("mismatched_share", safe_ratio(F.col("mismatched"), F.col("dated")))


MONTHLY_ARRIVALS_SQL = with_warehouse(
    """
SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
FROM f GROUP BY state, arrival_year, arrival_month
"""
)

MONTHLY_ARRIVALS_GIVEN_STATES_SQL = with_warehouse(
    """
SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
FROM f WHERE state IN ('FL', 'NY', 'HI')
GROUP BY state, arrival_year, arrival_month
"""
)

AVERAGE_DAILY_TRAFFIC_SQL = with_warehouse(
    """
SELECT state, arrival_year, arrival_month, arrivals, days_in_month,
       arrivals / days_in_month AS arrivals_per_day
FROM (
  SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals,
         CAST(day(last_day(make_date(arrival_year, arrival_month, 1))) AS INTEGER) AS days_in_month
  FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL
  GROUP BY state, arrival_year, arrival_month
) AS g
"""
)

AVERAGE_AGE_BY_MONTH_SQL = with_warehouse(
    """
SELECT state, arrival_year, arrival_month, avg(age) AS avg_age, CAST(count(age) AS BIGINT) AS aged
FROM f GROUP BY state, arrival_year, arrival_month
"""
)

CUMULATIVE_ARRIVALS_SQL = with_warehouse(
    """
SELECT state, arrival_year, arrival_month, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY state, arrival_year ORDER BY arrival_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_arrivals
FROM (
  SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
  FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL
  GROUP BY state, arrival_year, arrival_month
) AS g
"""
)

MONTH_OVER_MONTH_CHANGE_SQL = with_warehouse(
    """
SELECT g.state, g.arrival_year, g.arrival_month, g.arrivals,
       p.arrivals AS previous_arrivals,
       g.arrivals - p.arrivals AS change,
       CAST(g.arrivals - p.arrivals AS DOUBLE) / p.arrivals AS change_ratio
FROM (SELECT * FROM fm) AS g LEFT JOIN (SELECT * FROM fm) AS p
  ON p.state = g.state
 AND p.arrival_year * 12 + p.arrival_month = g.arrival_year * 12 + g.arrival_month - 1
"""
)

STATE_SHARE_OF_MONTH_SQL = with_warehouse(
    """
SELECT arrival_year, arrival_month, state, arrivals, month_total,
       CAST(arrivals AS DOUBLE) / month_total AS share
FROM (
  SELECT arrival_year, arrival_month, state, arrivals,
         CAST(sum(arrivals) OVER (PARTITION BY arrival_year, arrival_month) AS BIGINT) AS month_total
  FROM (
    SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
    FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL
    GROUP BY state, arrival_year, arrival_month
  ) AS g
) AS w
"""
)

ARRIVAL_MONTH_MISMATCH_SQL = with_warehouse(
    """
SELECT arrival_year, arrival_month, rows, dated, mismatched,
       CASE WHEN dated = 0 THEN NULL ELSE CAST(mismatched AS DOUBLE) / dated END AS mismatched_share
FROM (
  SELECT arrival_year, arrival_month,
         CAST(count(*) AS BIGINT) AS rows,
         CAST(count(arrival_date) AS BIGINT) AS dated,
         CAST(count(*) FILTER (WHERE arrival_date IS NOT NULL AND (
              arrival_year IS NULL OR arrival_month IS NULL
              OR year(arrival_date) <> arrival_year OR month(arrival_date) <> arrival_month)) AS BIGINT)
           AS mismatched
  FROM f GROUP BY arrival_year, arrival_month
) AS g
"""
)
