"""Reports over the states dimension and the city demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import safe_ratio
from arrivals_mart.plans.fact_sql import with_warehouse
from arrivals_mart.plans.temperature import state_population


def foreign_born_share(states: DataFrame) -> DataFrame:
    """Share of foreign-born residents of the listed cities, per states row."""
    return states.select(
        "state",
        "state_code",
        "total_foreign_born",
        "total_population",
        safe_ratio(F.col("total_foreign_born"), F.col("total_population")).alias("foreign_born_share"),
    )


def arrivals_per_capita(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals per 1,000 residents of the listed cities, per state code."""
    counts = fact.groupBy("state").agg(F.count(F.lit(1)).alias("arrivals"))
    joined = counts.join(state_population(states), F.col("state") == F.col("_p_code"), "left")
    return joined.select(
        "state",
        "arrivals",
        "total_population",
        safe_ratio(F.col("arrivals") * 1000, F.col("total_population")).alias("arrivals_per_1000"),
    )


def states_without_arrivals(states: DataFrame, fact: DataFrame) -> DataFrame:
    """States rows whose code has no fact row at all (an anti join on the code)."""
    codes = fact.select(F.col("state").alias("_f_code")).distinct()
    missing = states.join(codes, states["state_code"] == codes["_f_code"], "left_anti")
    return missing.select("state", "state_code", "total_population")


def race_mix_by_state(demographics: DataFrame) -> DataFrame:
    """Residents and cities per state code and race group, with the group's share.

    Rows identical in every column count once.
    """
    rows = demographics.distinct()
    groups = rows.groupBy("state_code", "race").agg(
        F.sum("race_count").alias("residents"),
        F.count_distinct("city", "state").alias("cities"),
    )
    total = F.sum("residents").over(Window.partitionBy("state_code"))
    return groups.withColumn("share", safe_ratio(F.col("residents"), total))


FOREIGN_BORN_SHARE_SQL = with_warehouse(
    """
SELECT state, state_code, total_foreign_born, total_population,
       CASE WHEN total_population = 0 THEN NULL
            ELSE CAST(total_foreign_born AS DOUBLE) / total_population END AS foreign_born_share
FROM s
"""
)

ARRIVALS_PER_CAPITA_SQL = with_warehouse(
    """
SELECT g.state, g.arrivals, p.total_population,
       CASE WHEN p.total_population = 0 THEN NULL
            ELSE CAST(g.arrivals AS DOUBLE) * 1000 / p.total_population END AS arrivals_per_1000
FROM (SELECT state, CAST(count(*) AS BIGINT) AS arrivals FROM f GROUP BY state) AS g
LEFT JOIN (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS total_population
           FROM s GROUP BY state_code) AS p ON p.state_code = g.state
"""
)

STATES_WITHOUT_ARRIVALS_SQL = with_warehouse(
    """
SELECT state, state_code, total_population FROM s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.state = s.state_code)
"""
)

RACE_MIX_BY_STATE_SQL = """
SELECT state_code, race, residents, cities,
       CASE WHEN sum(residents) OVER (PARTITION BY state_code) = 0 THEN NULL
            ELSE CAST(residents AS DOUBLE) / sum(residents) OVER (PARTITION BY state_code) END AS share
FROM (
  SELECT state_code, race, CAST(sum(race_count) AS BIGINT) AS residents,
         CAST(count(DISTINCT (city, state)) AS BIGINT) AS cities
  FROM (SELECT DISTINCT * FROM city_demographics) AS d
  GROUP BY state_code, race
) AS g
"""
