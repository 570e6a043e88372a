"""Deliveries into the record table and the fact, and reports on what they change."""

from __future__ import annotations

import itertools
import math
import os

import pytest

from arrivals_mart import schemas
from arrivals_mart.operators import facts
from arrivals_mart.plans import cube, deliveries, fact_changes, file_profile
from arrivals_mart.sources.parquet_tables import read_arrivals_fact

STATES = [("Florida", "FL", 1, 1, 2, 0), ("Texas", "TX", 1, 1, 2, 0)]
FIELDS = ("cicid", "source_file", "dtadfile", "i94yr", "i94mon", "i94addr", "i94mode", "arrdate", "depdate", "i94visa", "gender")
# Made-up records. The second file closes stay 1, moves record 3 to another month and repeats record 2.
FIRST = [
    (1, "jan", "20160105", 2016.0, 1.0, "FL", 1.0, 20460.0, None, 2.0, "F"),
    (2, "jan", "20160105", 2016.0, 1.0, "TX", 1.0, 20461.0, 20470.0, 1.0, "M"),
    (3, "feb", "20160205", 2016.0, 2.0, "TX", 1.0, 20491.0, 20499.0, 2.0, None),
    (1001, "feb", "20160205", None, 2.0, "FL", 1.0, 20492.0, 20493.0, None, "F"),
    (1002, "mar", "20160305", 2016.0, 3.0, "FL", 1.0, 20520.0, 20519.0, 3.0, "F"),
]
SECOND = [
    (1, "jan_r1", "20160406", 2016.0, 1.0, "FL", 1.0, 20460.0, 20465.0, 2.0, "F"),
    (2, "jan", "20160105", 2016.0, 1.0, "TX", 1.0, 20461.0, 20470.0, 1.0, "M"),
    (3, "feb_r1", "20160406", 2016.0, 1.0, "TX", 1.0, 20491.0, 20499.0, 2.0, None),
]


def records(spark, rows):
    filled = [[dict(zip(FIELDS, row, strict=True)).get(name) for name in schemas.RAW_ARRIVALS.names] for row in rows]
    return spark.createDataFrame(filled, schemas.RAW_ARRIVALS)


@pytest.fixture(scope="module")
def states(spark):
    return spark.createDataFrame(STATES, schemas.STATES)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


def test_only_touched_periods_are_rewritten(spark, states, tmp_out):
    fact = deliveries.DeliveryStore(tmp_out).fact
    touched = deliveries.apply_delivery(spark, records(spark, FIRST), states, tmp_out, block_size=1000)
    assert sorted(touched, key=str) == [(2016, 1), (2016, 2), (2016, 3), (None, 2)]
    before = files(fact)
    assert sorted(deliveries.apply_delivery(spark, records(spark, SECOND), states, tmp_out, block_size=1000)) == [(2016, 1), (2016, 2)]
    after = files(fact)
    for part in ("arrival_year=2016/arrival_month=3", f"arrival_year={deliveries.NO_VALUE}"):
        kept = {f: t for f, t in before.items() if part in f}
        assert kept and kept == {f: t for f, t in after.items() if part in f}


def test_changes_count_copies(spark, states):
    old = facts.arrival_rows(records(spark, FIRST), states, dedupe=False)
    # One copy more of record 2's row, record 3 gone.
    new = facts.arrival_rows(records(spark, FIRST[:2] + FIRST[1:2] + FIRST[3:]), states, dedupe=False)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in fact_changes.fact_changes(old, new).collect()}
    assert rows == {
        ("FL", 2016, 1): (1, 1, 0, 0, None, None),
        ("TX", 2016, 1): (1, 2, 1, 0, 9.0, 9.0),
        ("TX", 2016, 2): (1, 0, 0, 1, 8.0, None),
        ("FL", None, 2): (1, 1, 0, 0, 1.0, 1.0),
        ("FL", 2016, 3): (1, 1, 0, 0, None, None),
    }


def test_cube_levels_add_up(spark, states):
    rows = cube.arrivals_cube(facts.arrival_rows(records(spark, FIRST), states)).collect()
    levels = {r.level for r in rows}
    assert len(levels) == 16 and {"total", "period+gender", "period+state+visa_categories+gender"} <= levels
    assert all(sum(r.arrivals for r in rows if r.level == level) == 5 for level in levels)
    assert [tuple(r)[6:] for r in rows if r.level == "total"] == [(5, None, 6.0)]
    assert sorted((str(r.gender), r.arrivals, r.avg_stay) for r in rows if r.level == "gender") == [
        ("F", 3, 1.0), ("M", 1, 9.0), ("None", 1, 8.0),
    ]


def test_profile_of_odd_columns(spark):
    rows = [("a", 1, 0.0, "é"), ("a", 1, -0.0, ""), ("a", 2, math.nan, None), ("b", None, None, None), ("b", None, None, None)]
    table = spark.createDataFrame(rows, "source_file string, number long, value double, word string")
    assert sorted(tuple(r) for r in file_profile.profile_files(table).collect()) == [
        ("a", "number", 3, 0, 2, 1.0, 2.0, None, None),
        ("a", "value", 3, 1, 1, 0.0, 0.0, None, None),
        ("a", "word", 3, 1, 2, None, None, 0, 1),
        ("b", "number", 2, 2, 0, None, None, None, None),
        ("b", "value", 2, 2, 0, None, None, None, None),
        ("b", "word", 2, 2, 0, None, None, None, None),
    ]
