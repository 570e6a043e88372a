"""Length of stay, age and departure reports per state.

Exact counts and means are one grouped aggregate. Medians and quartiles use
`percentile_approx`, a mergeable sketch with a partial aggregate on the map
side, so a state holding a third of all rows never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import safe_ratio
from arrivals_mart.plans.fact_sql import with_warehouse

# Sketch accuracy of percentile_approx: rank error at most n / ACCURACY (0.1% of n), a tenth of
# the 1% a dashboard allows; higher accuracy only makes the per-state sketches larger.
PERCENTILE_ACCURACY = 1_000


def completed_stay():
    """stayed_days where it is a completed stay (not NULL, not negative), else NULL."""
    return F.when(F.col("stayed_days") >= 0, F.col("stayed_days"))


def average_stay_by_state_and_visa(fact: DataFrame) -> DataFrame:
    """Arrivals, completed stays, their mean and longest per state and visa category."""
    stay = completed_stay()
    return fact.groupBy("state", "visa_categories").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(stay).alias("completed_stays"),
        F.avg(stay).alias("avg_stay"),
        F.max(stay).alias("max_stay"),
    )


def average_age_by_state_and_visa(fact: DataFrame) -> DataFrame:
    """Mean non-NULL age per state and visa category, implausible ages included."""
    return fact.groupBy("state", "visa_categories").agg(
        F.count("age").alias("aged"),
        F.avg("age").alias("avg_age"),
    )


def completed_stay_rate(fact: DataFrame) -> DataFrame:
    """Share of each state's arrivals with a recorded departure."""
    counts = fact.groupBy("state").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("departure_date").alias("departed"),
    )
    return counts.withColumn("departed_share", safe_ratio(F.col("departed"), F.col("arrivals")))


def negative_stay_report(fact: DataFrame) -> DataFrame:
    """Rows per state whose departure lies before the arrival; the fact keeps them."""
    counts = fact.groupBy("state").agg(
        F.count("stayed_days").alias("with_stay"),
        F.count(F.when(F.col("stayed_days") < 0, 1)).alias("negative"),
        F.min("stayed_days").alias("worst"),
    )
    return counts.select(
        "state",
        "with_stay",
        "negative",
        safe_ratio(F.col("negative"), F.col("with_stay")).alias("negative_share"),
        "worst",
    )


def approx_median_stay_by_state(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median of completed stays per state."""
    stays = fact.where(F.col("stayed_days") >= 0)
    return stays.groupBy("state").agg(
        F.count(F.lit(1)).alias("completed_stays"),
        F.percentile_approx("stayed_days", 0.5, accuracy).cast("int").alias("median_stay"),
    )


def approx_age_quartiles_by_state(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of non-NULL ages per state."""
    aged = fact.where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    per_state = aged.groupBy("state").agg(F.count(F.lit(1)).alias("aged"), q.alias("_q"))
    return per_state.select(
        "state",
        "aged",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["age_p25", "age_p50", "age_p75"])],
    )


AVERAGE_STAY_BY_STATE_AND_VISA_SQL = with_warehouse(
    """
SELECT state, visa_categories, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(*) FILTER (WHERE stayed_days >= 0) AS BIGINT) AS completed_stays,
       avg(stayed_days) FILTER (WHERE stayed_days >= 0) AS avg_stay,
       max(stayed_days) FILTER (WHERE stayed_days >= 0) AS max_stay
FROM f GROUP BY state, visa_categories
"""
)

AVERAGE_AGE_BY_STATE_AND_VISA_SQL = with_warehouse(
    """
SELECT state, visa_categories, CAST(count(age) AS BIGINT) AS aged, avg(age) AS avg_age
FROM f GROUP BY state, visa_categories
"""
)

COMPLETED_STAY_RATE_SQL = with_warehouse(
    """
SELECT state, CAST(count(*) AS BIGINT) AS arrivals, CAST(count(departure_date) AS BIGINT) AS departed,
       CAST(count(departure_date) AS DOUBLE) / count(*) AS departed_share
FROM f GROUP BY state
"""
)

NEGATIVE_STAY_REPORT_SQL = with_warehouse(
    """
SELECT state, CAST(count(stayed_days) AS BIGINT) AS with_stay,
       CAST(count(*) FILTER (WHERE stayed_days < 0) AS BIGINT) AS negative,
       CASE WHEN count(stayed_days) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE stayed_days < 0) AS DOUBLE) / count(stayed_days) END
         AS negative_share,
       min(stayed_days) AS worst
FROM f GROUP BY state
"""
)


# Lower bounds (days) of the stay-length bands and their labels.
STAY_BANDS = [(0, "same day"), (1, "1-3 days"), (4, "4-7 days"), (8, "8-14 days"), (15, "15-30 days"),
              (31, "31-90 days"), (91, "91+ days")]


def stay_length_distribution(fact: DataFrame) -> DataFrame:
    """Completed stays per state and length band, with the band's share of the state's stays."""
    stays = fact.where(F.col("stayed_days") >= 0)
    start = F.when(F.col("stayed_days") >= STAY_BANDS[-1][0], F.lit(STAY_BANDS[-1][0]))
    for low, _ in reversed(STAY_BANDS[:-1]):
        start = start.when(F.col("stayed_days") >= low, F.lit(low))
    label = None
    for low, name in STAY_BANDS:
        cond = F.col("band_start") == low
        label = F.when(cond, name) if label is None else label.when(cond, name)
    counts = stays.groupBy("state", start.alias("band_start")).agg(F.count(F.lit(1)).alias("stays"))
    total = F.sum("stays").over(Window.partitionBy("state"))
    return counts.select(
        "state", "band_start", label.alias("stay_band"), "stays", safe_ratio(F.col("stays"), total).alias("share")
    )


STAY_LENGTH_DISTRIBUTION_SQL = with_warehouse(
    """
SELECT state, band_start, CASE band_start WHEN 0 THEN 'same day' WHEN 1 THEN '1-3 days' WHEN 4 THEN '4-7 days'
         WHEN 8 THEN '8-14 days' WHEN 15 THEN '15-30 days' WHEN 31 THEN '31-90 days' ELSE '91+ days' END AS stay_band,
       stays, CAST(stays AS DOUBLE) / sum(stays) OVER (PARTITION BY state) AS share
FROM (
  SELECT state,
         CASE WHEN stayed_days >= 91 THEN 91 WHEN stayed_days >= 31 THEN 31 WHEN stayed_days >= 15 THEN 15
              WHEN stayed_days >= 8 THEN 8 WHEN stayed_days >= 4 THEN 4 WHEN stayed_days >= 1 THEN 1 ELSE 0 END
           AS band_start,
         CAST(count(*) AS BIGINT) AS stays
  FROM f WHERE stayed_days >= 0 GROUP BY 1, 2
) AS g
"""
)
