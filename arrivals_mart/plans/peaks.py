"""Rankings: most visited states and peak days, weeks and months.

Global top-k is an aggregate followed by `orderBy(...).limit(k)`, which Spark
runs as a distributed take-ordered (each task keeps its own k best, Spark's driver
merges k rows per task). Ranks are numbered on those k rows only. Ties break
on the key, so every ranking is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import month_start, week_start
from arrivals_mart.plans.fact_sql import with_warehouse

GRAINS = {
    "day": lambda c: F.col(c),
    "week": week_start,
    "month": month_start,
}


def _top_k(counts: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def period_of(grain: str) -> Column:
    """The period holding arrival_date at `grain`: the day, ISO week (its Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    return GRAINS[grain]("arrival_date")


def peak_periods(fact: DataFrame, grain: str = "month", k: int = 3, per_state: bool = False) -> DataFrame:
    """The `k` periods with most dated arrivals; ties by the earlier period.

    With `per_state`, the ranking is done within each state: a window over the
    aggregated (state, period) rows, a few hundred per state at most.
    """
    dated = fact.where(F.col("arrival_date").isNotNull())
    keys = ["state"] if per_state else []
    counts = dated.groupBy(*keys, period_of(grain).alias("period")).agg(F.count(F.lit(1)).alias("arrivals"))
    order = [F.col("arrivals").desc(), F.col("period").asc()]
    if not per_state:
        return _top_k(counts, order, k).select("rank", "period", "arrivals")
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("state").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("state", "rank", "period", "arrivals")


def peak_months_per_state(fact: DataFrame, k: int = 3) -> DataFrame:
    """For each state, its `k` calendar months (by arrival date) with most arrivals."""
    return peak_periods(fact, "month", k, per_state=True)


def top_visited_states(fact: DataFrame, states: DataFrame, k: int = 10) -> DataFrame:
    """The `k` state codes with most arrivals, with their name from the states dimension.

    Where several states rows share a code, the smallest name in binary order is
    used. The name lookup joins only the k ranked rows, broadcast.
    """
    counts = fact.groupBy(F.col("state").alias("state_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    ranked = _top_k(counts, [F.col("arrivals").desc(), F.col("state_code").asc()], k)
    names = states.groupBy("state_code").agg(F.min("state").alias("state_name"))
    named = names.join(F.broadcast(ranked), "state_code", "right")
    return named.select("rank", "state_code", "state_name", "arrivals")


def _peak_sql(period: str, k: int) -> str:
    return with_warehouse(
        f"""
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, period ASC) AS INTEGER) AS rank, period, arrivals
FROM (SELECT {period} AS period, CAST(count(*) AS BIGINT) AS arrivals
      FROM f WHERE arrival_date IS NOT NULL GROUP BY 1) AS g
ORDER BY arrivals DESC, period ASC
LIMIT {k}
"""
    )


PEAK_ARRIVAL_MONTHS_SQL = _peak_sql("CAST(date_trunc('month', arrival_date) AS DATE)", 3)
PEAK_ARRIVAL_DAYS_SQL = _peak_sql("arrival_date", 10)
PEAK_ARRIVAL_WEEKS_SQL = _peak_sql("CAST(date_trunc('week', arrival_date) AS DATE)", 5)

PEAK_MONTHS_PER_STATE_SQL = with_warehouse(
    """
SELECT state, rank, period, arrivals
FROM (
  SELECT state, period, arrivals,
         CAST(row_number() OVER (PARTITION BY state ORDER BY arrivals DESC, period ASC) AS INTEGER) AS rank
  FROM (SELECT state, CAST(date_trunc('month', arrival_date) AS DATE) AS period,
               CAST(count(*) AS BIGINT) AS arrivals
        FROM f WHERE arrival_date IS NOT NULL GROUP BY 1, 2) AS g
) AS r
WHERE rank <= 3
"""
)

TOP_VISITED_STATES_SQL = with_warehouse(
    """
SELECT CAST(row_number() OVER (ORDER BY g.arrivals DESC, g.state_code ASC) AS INTEGER) AS rank,
       g.state_code, n.state_name, g.arrivals
FROM (SELECT state AS state_code, CAST(count(*) AS BIGINT) AS arrivals FROM f GROUP BY state) AS g
LEFT JOIN (SELECT state_code, min(state) AS state_name FROM s GROUP BY state_code) AS n
  ON n.state_code = g.state_code
ORDER BY g.arrivals DESC, g.state_code ASC
LIMIT 10
"""
)
