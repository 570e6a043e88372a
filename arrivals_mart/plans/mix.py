"""How arrivals split by visa category, gender, age band and weekday.

Counts come from one grouped aggregate; shares divide by a window total over
the aggregated rows, never by a join back to the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import age_band, iso_weekday, safe_ratio
from arrivals_mart.plans.fact_sql import with_warehouse


def share_of(fact: DataFrame, within: Sequence[str], by: Sequence[str | Column]) -> DataFrame:
    """Rows per (`within`, `by`) group, with the share of all rows of its `within` group.

    An empty `within` means shares of the whole table; its window then covers
    only the aggregated rows, a handful per category.
    """
    counts = fact.groupBy(*within, *by).agg(F.count(F.lit(1)).alias("arrivals"))
    total = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn("share", safe_ratio(F.col("arrivals"), F.sum("arrivals").over(total)))


def visa_mix(fact: DataFrame) -> DataFrame:
    """Arrivals and share per visa category, over the whole fact."""
    return share_of(fact, [], ["visa_categories"])


def visa_mix_by_state(fact: DataFrame) -> DataFrame:
    """Visa category mix within each state."""
    return share_of(fact, ["state"], ["visa_categories"])


def visa_mix_by_month(fact: DataFrame) -> DataFrame:
    """Visa category mix in each recorded year and month."""
    return share_of(fact, ["arrival_year", "arrival_month"], ["visa_categories"])


def gender_mix_by_state(fact: DataFrame) -> DataFrame:
    """Arrivals by gender within each state; values compare exactly, NULL is a group."""
    return share_of(fact, ["state"], ["gender"])


def age_distribution_by_state(fact: DataFrame) -> DataFrame:
    """Arrivals per state by ten-year age band (-1 for negative, 120 for 120 and up)."""
    banded = fact.withColumn("age_band", age_band("age"))
    return share_of(banded, ["state"], ["age_band"])


def arrivals_by_weekday(fact: DataFrame) -> DataFrame:
    """Dated arrivals per state and ISO weekday (1 Monday .. 7 Sunday), with shares."""
    dated = fact.where(F.col("arrival_date").isNotNull()).withColumn("weekday", iso_weekday("arrival_date"))
    return share_of(dated, ["state"], ["weekday"])


def top_states_by_visa(fact: DataFrame, k: int = 3) -> DataFrame:
    """For each visa category, the `k` states with most arrivals; ties by state code."""
    counts = fact.groupBy("visa_categories", "state").agg(F.count(F.lit(1)).alias("arrivals"))
    order = Window.partitionBy("visa_categories").orderBy(F.col("arrivals").desc(), F.col("state").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("visa_categories", "rank", "state", "arrivals")


def _share_sql(within: str, by: str, source: str = "f") -> str:
    keys = ", ".join(k for k in [within, by] if k)
    over = f"PARTITION BY {within}" if within else ""
    return with_warehouse(
        f"""
SELECT {keys}, arrivals, CAST(arrivals AS DOUBLE) / sum(arrivals) OVER ({over}) AS share
FROM (SELECT {keys}, CAST(count(*) AS BIGINT) AS arrivals FROM {source} GROUP BY {keys}) AS g
"""
    )


VISA_MIX_SQL = _share_sql("", "visa_categories")
VISA_MIX_BY_STATE_SQL = _share_sql("state", "visa_categories")
VISA_MIX_BY_MONTH_SQL = _share_sql("arrival_year, arrival_month", "visa_categories")
GENDER_MIX_BY_STATE_SQL = _share_sql("state", "gender")
AGE_DISTRIBUTION_BY_STATE_SQL = _share_sql(
    "state",
    "age_band",
    """(SELECT state, CASE WHEN age IS NULL THEN NULL WHEN age < 0 THEN -1 WHEN age >= 120 THEN 120
                      ELSE CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band FROM f) AS banded""",
)
ARRIVALS_BY_WEEKDAY_SQL = _share_sql(
    "state",
    "weekday",
    "(SELECT state, CAST(isodow(arrival_date) AS INTEGER) AS weekday FROM f "
    "WHERE arrival_date IS NOT NULL) AS dated",
)

TOP_STATES_BY_VISA_SQL = with_warehouse(
    """
SELECT visa_categories, rank, state, arrivals
FROM (
  SELECT visa_categories, state, arrivals,
         CAST(row_number() OVER (PARTITION BY visa_categories ORDER BY arrivals DESC, state ASC) AS INTEGER)
           AS rank
  FROM (SELECT visa_categories, state, CAST(count(*) AS BIGINT) AS arrivals
        FROM f GROUP BY visa_categories, state) AS g
) AS r
WHERE rank <= 3
"""
)
