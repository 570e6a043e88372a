"""Destination states of air arrivals that the fact leaves out because the code is misspelled or missing.

A code in small letters or with spaces around it is read as meant. Where there is none, most others on the
same flight who also leave on the same day tell where the party went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.operators.facts import AIR
from arrivals_mart.operators.joins import known_codes
from arrivals_mart.plans.fact_sql import LATEST_RECORDS_SQL, STATES_SQL

#: What companions share: port, airline, flight, arrival and departure.
TRIP = ("i94port", "airline", "fltno", "arrdate", "depdate")

RECOVERED_STATES_SQL = rf"""
WITH codes AS (SELECT DISTINCT state_code FROM ({STATES_SQL}) AS s WHERE state_code IS NOT NULL),
air AS (
  SELECT cicid, i94addr, i94port, airline, fltno, nullif(arrdate, 'nan'::DOUBLE) AS arrdate,
         nullif(depdate, 'nan'::DOUBLE) AS depdate, upper(regexp_replace(i94addr, '^\s+|\s+$', '', 'g')) AS spelled
  FROM ({LATEST_RECORDS_SQL}) AS m
  WHERE i94mode = 1
),
coded AS (SELECT air.*, state_code AS code FROM air LEFT JOIN codes ON spelled = state_code),
votes AS (
  SELECT a.cicid, b.code, count(*) AS n
  FROM coded AS a JOIN coded AS b USING (i94port, airline, fltno, arrdate, depdate)
  WHERE coalesce(a.spelled, '') = '' AND b.code IS NOT NULL
  GROUP BY a.cicid, b.code
),
led AS (SELECT cicid, first(code ORDER BY n DESC, code) AS code, CAST(sum(n) AS BIGINT) AS n FROM votes GROUP BY cicid)
SELECT c.cicid, c.i94addr, coalesce(c.code, led.code) AS state,
       CASE WHEN c.code IS NOT NULL THEN 'spelling' WHEN led.code IS NOT NULL THEN 'companions' END AS basis,
       coalesce(led.n, 0) AS companions
FROM coded AS c LEFT JOIN led USING (cicid)
WHERE c.i94addr IS NULL OR c.i94addr NOT IN (SELECT state_code FROM codes)
"""


def recover_destination_states(records: DataFrame, states: DataFrame) -> DataFrame:
    """One row per air arrival whose destination, as written, is no state code of `states`.

    `records` has one row per record number. Returns cicid, i94addr as written, state, basis ('spelling',
    'companions' or missing) and companions: how many arrivals with a known state share port, airline, flight,
    arrival and departure with one that has none. Their most frequent state counts, on a tie the first by
    code. Unknown codes such as GU name another place, so companions don't replace them.
    """
    codes = known_codes(states)
    written = F.regexp_replace("i94addr", r"^\s+|\s+$", "")
    # NaN equals itself in a join, but says nothing about a trip.
    trip = [F.when(~F.isnan(c), F.col(c)).alias(c) if c.endswith("date") else F.col(c) for c in TRIP]
    air = records.where(F.col("i94mode") == AIR).select("cicid", "i94addr", *trip, F.upper(written).alias("_spelled"))
    coded = air.join(codes, F.col("_spelled") == F.col("_code"), "left")
    # Flights are summed by state first, so a flight never has more rows than there are states.
    by_state = coded.where("_code IS NOT NULL").dropna(subset=list(TRIP)).groupBy(*TRIP, "_code").agg(F.count("*").alias("_n"))
    trips = by_state.groupBy(*TRIP).agg(
        F.min(F.struct(-F.col("_n"), "_code"))["_code"].alias("_led_by"), F.sum("_n").alias("_companions")
    )
    unknown = coded.where(F.col("_code").isNull() | (F.col("_code") != F.col("i94addr")))
    silent = F.coalesce("_spelled", F.lit("")) == ""
    # Only arrivals without any code look for companions; the others pass by.
    led = unknown.where(silent).join(trips, list(TRIP), "left")
    rest = unknown.where(~silent).withColumns({"_led_by": F.lit(None).cast("string"), "_companions": F.lit(0).cast("bigint")})
    basis = F.when(F.col("_code").isNotNull(), "spelling").when(F.col("_led_by").isNotNull(), "companions")
    return led.unionByName(rest).select(
        "cicid", "i94addr", F.coalesce("_code", "_led_by").alias("state"), basis.alias("basis"),
        F.coalesce("_companions", F.lit(0)).alias("companions"),
    )
