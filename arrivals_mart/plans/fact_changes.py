"""What a new version of the arrivals fact changes, before it replaces the old one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_mart.plans import fact_sql

GROUP = ["state", "arrival_year", "arrival_month"]
KEY_COLUMN = "person_id"

_NEW = fact_sql.accepted_records_sql(f"({fact_sql.LATEST_RECORDS_SQL}) AS latest")
_OLD = fact_sql.accepted_records_sql("(SELECT * FROM arrivals WHERE NOT ends_with(source_file, '_r1')) AS first")
FACT_CHANGES_SQL = f"""
WITH s AS ({fact_sql.STATES_SQL}),
accepted_old AS ({_OLD}),
accepted_new AS ({_NEW}),
both_versions AS (
  SELECT *, 1 AS old, 0 AS new FROM ({fact_sql.fact_rows_sql(True, "accepted_old")}) AS o
  UNION ALL
  SELECT *, 0 AS old, 1 AS new FROM ({fact_sql.fact_rows_sql(True, "accepted_new")}) AS n
),
counted AS (
  SELECT * EXCLUDE (old, new), sum(old) AS old, sum(new) AS new FROM both_versions GROUP BY ALL
)
SELECT state, arrival_year, arrival_month,
       CAST(sum(old) AS BIGINT) AS old_rows, CAST(sum(new) AS BIGINT) AS new_rows,
       CAST(sum(greatest(new - old, 0)) AS BIGINT) AS added, CAST(sum(greatest(old - new, 0)) AS BIGINT) AS removed,
       sum(stayed_days * old) FILTER (stayed_days >= 0) / nullif(sum(old) FILTER (stayed_days >= 0), 0) AS old_avg_stay,
       sum(stayed_days * new) FILTER (stayed_days >= 0) / nullif(sum(new) FILTER (stayed_days >= 0), 0) AS new_avg_stay
FROM counted
GROUP BY state, arrival_year, arrival_month
"""


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that `new` adds to and removes from `old`, per state, year and month of either.

    Both are versions of the arrivals fact. Rows are equal if all columns but `person_id` are, missing
    values included, and may occur several times, so numbers of copies are compared. Counting both versions
    in one aggregate needs no join: each side's copies are summed before the shuffle, however often a row
    occurs. Mean stays leave out missing and negative ones.
    """
    columns = [c for c in old.columns if c != KEY_COLUMN]

    def counted(df: DataFrame, in_old: int) -> DataFrame:
        return df.select(*columns, F.lit(in_old).alias("old"), F.lit(1 - in_old).alias("new"))

    rows = counted(old, 1).unionByName(counted(new, 0)).groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def mean_stay(copies: str) -> Column:
        valid = F.when(F.col("stayed_days") >= 0, F.col(copies))
        return F.try_divide(F.sum(valid * F.col("stayed_days")), F.sum(valid)).cast("double")

    return rows.groupBy(*GROUP).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        mean_stay("old").alias("old_avg_stay"),
        mean_stay("new").alias("new_avg_stay"),
    )
