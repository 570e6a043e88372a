"""Arrivals, mean age and mean stay at every level of detail, for dashboards that drill down."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_mart.plans.fact_sql import with_warehouse

#: Dimensions in the order in which a level names them, with their columns.
DIMENSIONS = {
    "period": ["arrival_year", "arrival_month"],
    "state": ["state"],
    "visa_categories": ["visa_categories"],
    "gender": ["gender"],
}
COLUMNS = [c for columns in DIMENSIONS.values() for c in columns]
TOTAL = "total"

ARRIVALS_CUBE_SQL = with_warehouse("""
SELECT coalesce(nullif(concat_ws('+',
         CASE WHEN grouping(arrival_year) = 0 THEN 'period' END,
         CASE WHEN grouping(state) = 0 THEN 'state' END,
         CASE WHEN grouping(visa_categories) = 0 THEN 'visa_categories' END,
         CASE WHEN grouping(gender) = 0 THEN 'gender' END), ''), 'total') AS level,
       arrival_year, arrival_month, state, visa_categories, gender,
       CAST(count(*) AS BIGINT) AS arrivals, avg(age) AS avg_age,
       avg(stayed_days) FILTER (stayed_days >= 0) AS avg_stay
FROM f
GROUP BY CUBE ((arrival_year, arrival_month), state, visa_categories, gender)
""")


def arrivals_cube(fact: DataFrame) -> DataFrame:
    """One row per group of each of the 16 levels.

    `level` names the dimensions that a row keeps, such as `period+gender`, or is `total`; the others'
    columns are missing. A value missing in the fact is a group of its own. The fact is read once and summed
    to the finest level, whose sums and counts then add up to all coarser ones.
    """
    stay = F.when(F.col("stayed_days") >= 0, F.col("stayed_days"))
    finest = fact.groupBy(*COLUMNS).agg(
        F.count("*").alias("arrivals"),
        F.sum("age").alias("ages"), F.count("age").alias("n_ages"),
        F.sum(stay).alias("stays"), F.count(stay).alias("n_stays"),
    )
    kept = [c for n in range(len(DIMENSIONS) + 1) for c in itertools.combinations(DIMENSIONS, n)]
    sets = [[F.col(column) for name in names for column in DIMENSIONS[name]] for names in kept]

    def named(name: str) -> Column:
        return F.when(F.grouping(DIMENSIONS[name][0]) == 0, F.lit(name))

    level = F.concat_ws("+", *map(named, DIMENSIONS))
    return finest.groupingSets(sets, *COLUMNS).agg(
        F.when(level == "", TOTAL).otherwise(level).alias("level"),
        F.sum("arrivals").alias("arrivals"),
        F.try_divide(F.sum("ages"), F.sum("n_ages")).cast("double").alias("avg_age"),
        F.try_divide(F.sum("stays"), F.sum("n_stays")).cast("double").alias("avg_stay"),
    ).select("level", *COLUMNS, "arrivals", "avg_age", "avg_stay")
