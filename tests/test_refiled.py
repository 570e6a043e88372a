"""Refiled arrivals: which differences count as small errors, and how chance likenesses are told apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from arrivals_mart import schemas
from arrivals_mart.plans import refiled

BASE = {
    "source_file": "x", "i94cit": 111.0, "i94res": 111.0, "i94port": "MIA", "arrdate": 20600.0, "depdate": 20610.0,
    "i94addr": "FL", "biryear": 1980.0, "gender": "F", "airline": "AA", "fltno": "17", "visatype": "WT",
}


def records(spark, rows):
    """Made-up arrival records that differ from one another as given."""
    full = [[{**BASE, "cicid": cicid, **changes}.get(n) for n in schemas.RAW_ARRIVALS.names] for cicid, changes in rows]
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


def linked(spark, rows):
    return sorted((r.record_a, r.record_b) for r in refiled.link_refiled_arrivals(records(spark, rows)).collect())


def flights(n, **changes):
    """`n` pairs on flights of their own; the second record of each has the changes."""
    return [row for i in range(n) for row in ((2 * i, {"fltno": f"f{i}"}), (2 * i + 1, {"fltno": f"f{i}", **changes}))]


def test_one_small_error_links(spark):
    pairs = [(2 * i, 2 * i + 1) for i in range(5)]
    for error in ({"gender": None}, {"arrdate": 20601.0}, {"biryear": 1979.0}, {"i94addr": None}, {"depdate": float("nan")}):
        assert linked(spark, flights(5, **error)) == pairs, error


def test_other_differences_do_not_link(spark):
    for change in ({}, {"gender": "M"}, {"arrdate": 20602.0}, {"i94cit": 112.0}, {"gender": None, "biryear": 1981.0}):
        assert linked(spark, flights(5, **change)) == [], change


def test_parties_with_all_ages_are_no_errors(spark):
    # Ages off by one are as frequent as ages off by two: members of a party, not errors.
    party = [(i, {"biryear": 1950.0 + i}) for i in range(40)]
    assert linked(spark, party) == []


def test_missing_fields_stay_apart_and_empty_records(spark):
    shifted = [(1, {"arrdate": None, "depdate": 20600.0}), (2, {"arrdate": 20600.0, "depdate": None})]
    assert linked(spark, shifted) == []
    assert linked(spark, []) == []
    nothing = {n: None for n in BASE if n != "source_file"}
    assert linked(spark, [(1, nothing), (2, nothing)]) == []


def test_records_without_a_near_neighbour_are_left_out_early(spark):
    fields = {f: F.lit(1.0) if f in refiled.NUMBERS else F.lit("a") for f in refiled.FIELDS}
    rows = spark.range(100).select(F.col("id").alias("cicid"), *[v.alias(f) for f, v in fields.items()])
    rows = rows.withColumns({"arrdate": F.col("cicid") * 10.0, "fltno": F.col("cicid").cast("string")})
    near = rows.where("cicid = 5").withColumns({"cicid": F.lit(-5).cast("long"), "fltno": F.lit(None).cast("string")})
    found = refiled._alike(rows.unionByName(near), refiled.HALVES[1], refiled.HALVES[0])
    assert sorted((r.cicid, r.field) for r in found.collect()) == [(-5, "fltno"), (5, "fltno")]
