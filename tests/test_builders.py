"""Hand-sized cases for the states, temperature and fact builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from arrivals_mart import schemas
from arrivals_mart.operators import dimensions, facts

D = dt.date


def demographics_rows(spark, rows):
    """City rows in the demographics schema: (city, state, male, female, total, foreign, code, race, count)."""
    full = [
        (city, state, None, m, f, t, None, fb, None, code, race, cnt)
        for city, state, m, f, t, fb, code, race, cnt in rows
    ]
    return spark.createDataFrame(full, schemas.CITY_DEMOGRAPHICS)


# Cities and counts made up for the test.
CITIES = [
    ("Alder", "California", 100, 110, 210, 20, "CA", "White", 120),
    ("Alder", "California", 100, 110, 210, 20, "CA", "Asian", 50),
    ("Birch", "California", None, None, 90, None, "CA", "White", 40),
    ("Cedar", "New York", 40, 60, 100, 30, "NY", "White", 55),
    ("Dune", "Texas", 10, 10, 20, 1, "TX", "Asian", 5),
]


def test_states_sum_white_rows_and_fill_nulls(spark):
    got = dimensions.build_states(demographics_rows(spark, CITIES))
    assert sorted(map(tuple, got.collect())) == [
        ("California", "CA", 100, 110, 300, 20),
        ("New York", "NY", 40, 60, 100, 30),
    ]
    assert got.schema == schemas.STATES


def test_states_compare_names_exactly_and_count_repeats(spark):
    rows = CITIES + [
        ("Cedar", "New York", 40, 60, 100, 30, "NY", "White", 55),  # the same row again
        ("Elm", "New York ", 1, 1, 2, 0, "NY", "White", 1),  # trailing space: another state row
        ("Fir", "Ohio", None, None, None, None, "OH", "white", 1),  # not exactly 'White'
    ]
    got = {(r.state, r.state_code): r.total_population for r in dimensions.build_states(demographics_rows(spark, rows)).collect()}
    assert got == {("California", "CA"): 300, ("New York", "NY"): 200, ("New York ", "NY"): 2}


def test_states_all_cities_counts_each_city_once(spark):
    got = dimensions.build_states_all_cities(demographics_rows(spark, CITIES))
    assert sorted(map(tuple, got.collect())) == [
        ("California", "CA", 100, 110, 300, 20),
        ("New York", "NY", 40, 60, 100, 30),
        ("Texas", "TX", 10, 10, 20, 1),
    ]


def test_temperatures_keep_one_year_and_country(spark):
    readings = spark.createDataFrame(
        [
            (D(2012, 4, 1), 13.5, None, "California", "United States"),
            (D(2012, 5, 1), None, None, "California", "United States"),
            (D(2012, 4, 1), 7.25, None, "New York", "United States"),
            (D(2012, 4, 1), 21.0, None, "Texas", "United States"),
            (D(2013, 4, 1), 14.0, None, "California", "United States"),
            (D(2012, 4, 1), 5.0, None, "Ontario", "Canada"),
            (D(2012, 4, 1), 5.0, None, "Georgia (State)", "United States"),
        ],
        schemas.STATE_TEMPERATURES,
    )
    states = dimensions.build_states(demographics_rows(spark, CITIES))
    got = sorted(map(tuple, dimensions.build_temperatures(readings, states).collect()), key=str)
    assert got == sorted(
        [
            (2012, 4, 13.5, "California", "CA"),
            (2012, 5, None, "California", "CA"),
            (2012, 4, 7.25, "New York", "NY"),
            (2012, 4, 21.0, "Texas", None),
            (2012, 4, 5.0, "Georgia (State)", None),
        ],
        key=str,
    )


def raw_rows(spark, rows):
    """Raw records from (cicid, yr, mon, addr, mode, arr, dep, age, visa, gender)."""
    fields = ["cicid", "i94yr", "i94mon", "i94addr", "i94mode", "arrdate", "depdate", "i94bir", "i94visa", "gender"]
    full = []
    for r in rows:
        d = dict(zip(fields, r))
        full.append(tuple(d.get(f.name) for f in schemas.RAW_ARRIVALS.fields))
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


# Arrival records made up for the test. Day 20454 is 2016-01-01, 20513 is 2016-02-29 and 20545 is 2016-04-01.
RAW = [
    (1, 2016.0, 4.0, "CA", 1.0, 20545.0, 20552.0, 30.0, 1.0, "F"),
    (2, 2016.0, 4.0, "CA", 1.0, 20545.0, 20552.0, 30.0, 1.0, "F"),
    (3, 2016.0, 4.0, "CA", 1.0, 20546.0, None, 41.0, 2.0, None),
    (4, 2016.0, 4.0, "NY", 1.0, 20550.0, 20548.0, None, 3.0, "M"),
    (5, 2016.0, 4.0, "NY", 1.0, 20550.0, 20548.0, None, None, "M"),
    (6, 2016.0, 2.0, "NY", 1.0, 20513.0, 20513.0, 22.0, 9.0, "F"),
    (7, 2016.0, 4.0, None, 1.0, 20545.0, 20552.0, 30.0, 1.0, "F"),
    (8, 2016.0, 4.0, "CA", 2.0, 20545.0, 20552.0, 35.0, 1.0, "M"),
    (9, 2016.0, 4.0, "CA", None, 20545.0, 20552.0, 36.0, 1.0, "M"),
    (10, 2016.0, 4.0, "TX", 1.0, 20545.0, 20552.0, 37.0, 1.0, "M"),
    (11, 2016.0, 4.0, "ca", 1.0, 20545.0, 20552.0, 38.0, 1.0, "M"),
    (12, 2016.0, 4.0, "CA", 1.0, 20545.0, float("nan"), 39.0, 1.0, "M"),
]

EXPECTED_FACT = [
    (2016, 4, "CA", D(2016, 4, 1), D(2016, 4, 8), 30, "Business", "F", 7),
    (2016, 4, "CA", D(2016, 4, 2), None, 41, "Pleasure", None, None),
    (2016, 4, "NY", D(2016, 4, 6), D(2016, 4, 4), None, "Student", "M", -2),
    (2016, 4, "NY", D(2016, 4, 6), D(2016, 4, 4), None, "Student", "M", -2),
    (2016, 2, "NY", D(2016, 2, 29), D(2016, 2, 29), 22, "Student", "F", 0),
    (2016, 4, "CA", D(2016, 4, 1), None, 39, "Business", "M", None),
]


def test_fact_filters_merges_and_decodes(spark):
    states = dimensions.build_states(demographics_rows(spark, CITIES))
    fact = facts.build_arrivals_fact(raw_rows(spark, RAW), states)
    assert fact.columns == schemas.ARRIVALS_FACT.names
    got = fact.collect()
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted(EXPECTED_FACT, key=str)
    ids = [r.person_id for r in got]
    assert None not in ids and len(set(ids)) == len(ids)


def test_fact_all_rows_keeps_every_accepted_record(spark):
    states = dimensions.build_states(demographics_rows(spark, CITIES))
    rows = facts.arrival_rows(raw_rows(spark, RAW), states, dedupe=False).collect()
    assert len(rows) == 7  # records 1-6 and 12
    assert sorted(set(map(tuple, rows)), key=str) == sorted(set(EXPECTED_FACT), key=str)


def test_stable_keys_do_not_depend_on_order_or_partitioning(spark):
    states = dimensions.build_states(demographics_rows(spark, CITIES))
    raw = raw_rows(spark, RAW)
    one = sorted((tuple(r) for r in facts.stable_arrival_rows(raw, states).collect()), key=str)
    shuffled = raw.repartition(5).orderBy("cicid", ascending=False)
    two = sorted((tuple(r) for r in facts.stable_arrival_rows(shuffled, states).collect()), key=str)
    assert one == two
    keys = [r[-1] for r in one]
    # Two NY rows decode alike but differ in raw visa code, so they keep two keys.
    assert len(keys) == len(set(keys)) == 6


def test_stable_key_keeps_null_apart_from_empty_string(spark):
    from arrivals_mart.functions import arrival_key

    df = spark.createDataFrame([Row(a=None, b="x"), Row(a="", b="x"), Row(a="x", b=None), Row(a="x", b="")])
    keys = [r.k for r in df.select(arrival_key(["a", "b"]).alias("k")).collect()]
    assert len(set(keys)) == 4


def test_fact_options_modes_and_unknown_visa_label(spark):
    states = dimensions.build_states(demographics_rows(spark, CITIES))
    raw = raw_rows(spark, RAW)
    sea_too = facts.arrival_rows(raw, states, modes=(1, 2), unknown_visa="Other").collect()
    # Record 8 (sea) now counts; records 4, 5 and 6 carry codes 3, NULL and 9.
    assert len(sea_too) == 7
    assert sorted({r.visa_categories for r in sea_too}) == ["Business", "Other", "Pleasure"]
    everyone = dimensions.build_states(demographics_rows(spark, CITIES), city_row=None)
    texas = facts.arrival_rows(raw, everyone).where("state = 'TX'").count()
    assert texas == 1  # Texas has no White row, so only the all-cities states keep it
