"""DuckDB SQL for the states dimension and the arrivals fact, shared by the
query statements in this package.

Each query module states what its query returns as one SQL statement over the
raw views `arrivals`, `city_demographics` and `state_temperatures`; the tests
run the statement in DuckDB and compare it with the Spark result. The fact's
`person_id` is left out, since it has no fixed value.
"""

from __future__ import annotations


def sql_int(expr: str) -> str:
    """Double to int as the Spark build does: truncated; NULL for NaN or out of range."""
    return (
        f"CASE WHEN isnan({expr}) OR {expr} >= 2147483648 OR {expr} <= -2147483649 "
        f"THEN NULL ELSE CAST(trunc({expr}) AS INTEGER) END"
    )


STATES_SQL = """
SELECT state, state_code,
       CAST(sum(coalesce(male_population, 0)) AS BIGINT) AS total_male_population,
       CAST(sum(coalesce(female_population, 0)) AS BIGINT) AS total_female_population,
       CAST(sum(coalesce(total_population, 0)) AS BIGINT) AS total_population,
       CAST(sum(coalesce(foreign_born, 0)) AS BIGINT) AS total_foreign_born
FROM city_demographics
WHERE race = 'White'
GROUP BY state, state_code
"""

STATES_ALL_CITIES_BODY = """
SELECT state, state_code,
       CAST(sum(m) AS BIGINT) AS total_male_population,
       CAST(sum(f) AS BIGINT) AS total_female_population,
       CAST(sum(p) AS BIGINT) AS total_population,
       CAST(sum(b) AS BIGINT) AS total_foreign_born
FROM (
  SELECT DISTINCT city, state, state_code, coalesce(male_population, 0) AS m,
         coalesce(female_population, 0) AS f, coalesce(total_population, 0) AS p,
         coalesce(foreign_born, 0) AS b
  FROM city_demographics
) AS c
GROUP BY state, state_code
"""



def accepted_records_sql(records: str) -> str:
    """The rows of `records` that the fact build accepts."""
    return f"""
SELECT *
FROM {records}
WHERE i94addr IS NOT NULL AND i94mode = 1
  AND i94addr IN (SELECT state_code FROM s)
"""


ACCEPTED_RECORDS_SQL = accepted_records_sql("arrivals")


def fact_rows_sql(merge: bool, accepted: str = "accepted") -> str:
    """Fact rows of the table or CTE `accepted`, merged on the eight raw attributes or one per record."""
    distinct = "DISTINCT " if merge else ""
    return f"""
SELECT arrival_year, arrival_month, state, arrival_date, departure_date, age, visa_categories, gender,
       CAST(departure_date - arrival_date AS INTEGER) AS stayed_days
FROM (
  SELECT {sql_int("i94yr")} AS arrival_year,
         {sql_int("i94mon")} AS arrival_month,
         i94addr AS state,
         DATE '1960-01-01' + {sql_int("arrdate")} AS arrival_date,
         DATE '1960-01-01' + {sql_int("depdate")} AS departure_date,
         {sql_int("i94bir")} AS age,
         CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure' ELSE 'Student' END
           AS visa_categories,
         gender
  FROM (
    SELECT {distinct}i94yr, i94mon, i94addr, arrdate, depdate, i94bir, i94visa, gender
    FROM {accepted}
  ) AS merged
) AS decoded
"""


FACT_ROWS_SQL = fact_rows_sql(merge=True)

#: One row per record number: its latest delivery.
LATEST_RECORDS_SQL = """
SELECT * EXCLUDE (winner)
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY cicid
           ORDER BY dtadfile IS NOT NULL DESC, dtadfile DESC, source_file DESC) AS winner
  FROM (SELECT DISTINCT * FROM arrivals) AS d
) AS r
WHERE winner = 1
"""

TEMPERATURES_SQL = """
SELECT CAST(year(r.dt) AS INTEGER) AS year, CAST(month(r.dt) AS INTEGER) AS month,
       r.AverageTemperature, r.State, s.state_code
FROM state_temperatures AS r
LEFT JOIN s ON r.State = s.state
WHERE r.dt >= DATE '2012-01-01' AND r.dt < DATE '2013-01-01' AND r.Country = 'United States'
"""

MONTHLY_TEMPERATURE_SQL = """
SELECT state_code, month, avg(AverageTemperature) AS temperature,
       CAST(count(AverageTemperature) AS BIGINT) AS readings
FROM t
WHERE state_code IS NOT NULL
GROUP BY state_code, month
"""


MONTHLY_FACT_SQL = """
SELECT state, arrival_year, arrival_month, CAST(count(*) AS BIGINT) AS arrivals
FROM f WHERE arrival_year IS NOT NULL AND arrival_month IS NOT NULL
GROUP BY state, arrival_year, arrival_month
"""


def with_warehouse(body: str) -> str:
    """`body` preceded by CTEs: s (states), accepted (raw records kept), f (fact),
    t (temperatures), mt (monthly temperature per state code) and fm (fact rows
    per state and month, year and month both present)."""
    return (
        f"WITH s AS ({STATES_SQL}),\n"
        f"accepted AS ({ACCEPTED_RECORDS_SQL}),\n"
        f"f AS ({FACT_ROWS_SQL}),\n"
        f"t AS ({TEMPERATURES_SQL}),\n"
        f"mt AS ({MONTHLY_TEMPERATURE_SQL}),\n"
        f"fm AS ({MONTHLY_FACT_SQL})\n"
        f"{body}"
    )


ARRIVALS_FACT_SQL = with_warehouse("SELECT * FROM f")
ARRIVALS_FACT_ALL_ROWS_SQL = with_warehouse(fact_rows_sql(merge=False))
STATES_DIMENSION_SQL = with_warehouse("SELECT * FROM s")
TEMPERATURE_DIMENSION_SQL = with_warehouse("SELECT * FROM t")
STATES_ALL_CITIES_SQL = STATES_ALL_CITIES_BODY
