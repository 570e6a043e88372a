"""Reports over the raw arrival records: what the fact build accepts and rejects,
what its merging removes, travel modes and distinct travellers.

The state lookup is a broadcast join of the known codes (size-checked), so the
raw scan is never shuffled for it; every count is a grouped aggregate with a
map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_mart.functions import safe_ratio, to_int
from arrivals_mart.operators.facts import AIR, accepted_records
from arrivals_mart.operators.joins import DEFAULT_BROADCAST_ROWS, keep_known_states, known_codes
from arrivals_mart.plans.fact_sql import sql_int, with_warehouse
from arrivals_mart.schemas import FACT_ATTRIBUTES
from arrivals_mart.sources.parquet_tables import write_table

# Rejection reasons, in the order the rules are applied.
REASONS = ["no_destination", "not_air", "unknown_state", "accepted"]
DISTINCT_RSD = 0.01


def classify_records(raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every raw record with `reason`: the first fact-build rule it fails, or 'accepted'.

    Rules in order: no destination; mode missing or not air; destination not a
    known state code (compared exactly).
    """
    codes = known_codes(states, max_broadcast_rows)
    flagged = raw.join(codes, raw["i94addr"] == codes["_code"], "left")
    reason = (
        F.when(F.col("i94addr").isNull(), "no_destination")
        .when(F.col("i94mode").isNull() | (F.col("i94mode") != float(AIR)), "not_air")
        .when(F.col("_code").isNull(), "unknown_state")
        .otherwise("accepted")
    )
    return flagged.withColumn("reason", reason).drop("_code")


def rejection_counts(classified: DataFrame) -> DataFrame:
    """Records per reason."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_rejected(
    spark: SparkSession,
    raw: DataFrame,
    states: DataFrame,
    path: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Write every rejected raw record with its reason to `path` (partitioned by
    reason, replacing earlier output) and return the records per reason.

    The counts come from an aggregate of their own, so they stay right when tasks are run again.
    """
    classified = classify_records(raw, states, max_broadcast_rows)
    write_table(classified.where(F.col("reason") != "accepted"), path, ["reason"])
    return rejection_counts(classified)


def duplicate_collapse_report(
    raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per state: accepted records, fact rows after merging, and how many merged away.

    One aggregate on the eight attributes gives both numbers: each group is one
    fact row and its size is the records it merged.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    groups = accepted.groupBy(*FACT_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_copies"))
    per_state = groups.groupBy(F.col("i94addr").alias("state")).agg(
        F.sum("_copies").alias("raw_records"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    merged = F.col("raw_records") - F.col("fact_rows")
    return per_state.select(
        "state",
        "raw_records",
        "fact_rows",
        merged.alias("merged"),
        safe_ratio(merged, F.col("raw_records")).alias("merged_share"),
    )


def arrivals_by_travel_mode(
    raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Raw records to known states per travel mode, with each mode's share of the state."""
    known = keep_known_states(raw, "i94addr", states, max_broadcast_rows)
    counts = known.groupBy(F.col("i94addr").alias("state"), "i94mode").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("state"))
    return counts.withColumn("share", safe_ratio(F.col("records"), total))


def distinct_travellers_by_state(
    raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Accepted records and exact distinct admission numbers per state.

    Spark runs the distinct count in two aggregates: first on (state, admnum),
    which spreads a hot state over all tasks, then a count per state.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    counts = accepted.groupBy(F.col("i94addr").alias("state")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("admnum").alias("travellers"),
    )
    return counts.withColumn("visits_per_traveller", safe_ratio(F.col("records"), F.col("travellers")))


def approx_distinct_travellers(
    raw: DataFrame,
    states: DataFrame,
    rsd: float = DISTINCT_RSD,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Accepted records and a HyperLogLog++ estimate of distinct admission numbers per state.

    The sketch has a fixed size per state and merges on the map side, so this
    needs no shuffle of admission numbers at all.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    return accepted.groupBy(F.col("i94addr").alias("state")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("admnum", rsd).alias("travellers"),
    )


ARRIVAL_REJECTION_REPORT_SQL = with_warehouse(
    """
SELECT reason, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT CASE WHEN i94addr IS NULL THEN 'no_destination'
              WHEN i94mode IS NULL OR i94mode <> 1 THEN 'not_air'
              WHEN i94addr NOT IN (SELECT state_code FROM s WHERE state_code IS NOT NULL) THEN 'unknown_state'
              ELSE 'accepted' END AS reason
  FROM arrivals
) AS r
GROUP BY reason
"""
)

DUPLICATE_COLLAPSE_REPORT_SQL = with_warehouse(
    """
SELECT state, raw_records, fact_rows, raw_records - fact_rows AS merged,
       CAST(raw_records - fact_rows AS DOUBLE) / raw_records AS merged_share
FROM (
  SELECT i94addr AS state, CAST(sum(copies) AS BIGINT) AS raw_records, CAST(count(*) AS BIGINT) AS fact_rows
  FROM (SELECT i94yr, i94mon, i94addr, arrdate, depdate, i94bir, i94visa, gender, count(*) AS copies
        FROM accepted GROUP BY ALL) AS g
  GROUP BY i94addr
) AS p
"""
)

ARRIVALS_BY_TRAVEL_MODE_SQL = with_warehouse(
    """
SELECT state, i94mode, records, CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY state) AS share
FROM (
  SELECT i94addr AS state, i94mode, CAST(count(*) AS BIGINT) AS records
  FROM arrivals WHERE i94addr IN (SELECT state_code FROM s)
  GROUP BY 1, 2
) AS g
"""
)

DISTINCT_TRAVELLERS_BY_STATE_SQL = with_warehouse(
    """
SELECT state, records, travellers, CAST(records AS DOUBLE) / travellers AS visits_per_traveller
FROM (
  SELECT i94addr AS state, CAST(count(*) AS BIGINT) AS records,
         CAST(count(DISTINCT admnum) AS BIGINT) AS travellers
  FROM accepted GROUP BY i94addr
) AS g
"""
)


def visa_type_mix(raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Accepted records per detailed visa type (B1, B2, WT, F1, ...), with each type's share.

    The fact keeps only the three visa classes; the delivered visa type answers
    which visas are used in more detail. Records are counted before merging.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    counts = accepted.groupBy("visatype").agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("share", safe_ratio(F.col("records"), F.sum("records").over(Window.partitionBy())))


def repeat_visitors_by_state(
    raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per state: travellers (admission numbers) and those arriving on two or more days.

    A re-delivered or repeated record has the same arrival day, so it does not
    make a traveller a repeat visitor. Three aggregates, each keyed by (state,
    traveller) or finer until the last, so a hot state spreads over every task.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    days = accepted.where(F.col("arrdate").isNotNull()).select(
        F.col("i94addr").alias("state"), "admnum", "arrdate"
    ).distinct()
    per_traveller = days.groupBy("state", "admnum").agg(F.count(F.lit(1)).alias("_days"))
    counts = per_traveller.groupBy("state").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.count(F.when(F.col("_days") >= 2, 1)).alias("repeat_travellers"),
        F.max("_days").alias("most_arrival_days"),
    )
    return counts.withColumn("repeat_share", safe_ratio(F.col("repeat_travellers"), F.col("travellers")))


VISA_TYPE_MIX_SQL = with_warehouse(
    """
SELECT visatype, records, CAST(records AS DOUBLE) / sum(records) OVER () AS share
FROM (SELECT visatype, CAST(count(*) AS BIGINT) AS records FROM accepted GROUP BY visatype) AS g
"""
)

REPEAT_VISITORS_BY_STATE_SQL = with_warehouse(
    """
SELECT state, travellers, repeat_travellers, most_arrival_days,
       CAST(repeat_travellers AS DOUBLE) / travellers AS repeat_share
FROM (
  SELECT state, CAST(count(*) AS BIGINT) AS travellers,
         CAST(count(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_travellers,
         CAST(max(days) AS BIGINT) AS most_arrival_days
  FROM (
    SELECT i94addr AS state, admnum, count(DISTINCT arrdate) AS days
    FROM accepted WHERE arrdate IS NOT NULL GROUP BY 1, 2
  ) AS t
  GROUP BY state
) AS g
"""
)


def arrivals_by_port(raw: DataFrame, states: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Accepted records per port of entry and recorded year and month, with the
    port's share of that month; the nearest the data comes to arrivals by city.

    Records are counted before merging, as delivered; a NULL port, year or month
    is its own group.
    """
    accepted = accepted_records(raw, states, max_broadcast_rows=max_broadcast_rows)
    keyed = accepted.select(
        "i94port", to_int("i94yr").alias("arrival_year"), to_int("i94mon").alias("arrival_month")
    )
    counts = keyed.groupBy("i94port", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("records"))
    month = Window.partitionBy("arrival_year", "arrival_month")
    return counts.withColumn("share", safe_ratio(F.col("records"), F.sum("records").over(month)))


ARRIVALS_BY_PORT_SQL = with_warehouse(
    f"""
SELECT i94port, arrival_year, arrival_month, records,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY arrival_year, arrival_month) AS share
FROM (
  SELECT i94port, {sql_int("i94yr")} AS arrival_year, {sql_int("i94mon")} AS arrival_month,
         CAST(count(*) AS BIGINT) AS records
  FROM accepted GROUP BY 1, 2, 3
) AS g
"""
)
