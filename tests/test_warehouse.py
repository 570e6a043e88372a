"""Quality gates, the star-schema build, month refreshes and record revisions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from arrivals_mart import schemas
from arrivals_mart.operators import facts
from arrivals_mart.operators.quality import DataQualityError, TableCheck, check_tables
from arrivals_mart.plans import warehouse
from arrivals_mart.sources import parquet_tables, tables
from tests.conftest import duck, normalized


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_gate_passes_and_fails_as_expected(spark, tmp_out):
    full = f"{tmp_out}/full"
    parquet_tables.write_table(spark.createDataFrame([("a", "A", 1, 1, 2, 0)], schemas.STATES), full)
    empty_flat = f"{tmp_out}/empty_flat"
    parquet_tables.write_table(spark.createDataFrame([], schemas.STATES), empty_flat)
    empty_parts = f"{tmp_out}/empty_parts"
    parquet_tables.write_table(spark.createDataFrame([], schemas.TEMPERATURES), empty_parts, ["State", "year"])
    missing = f"{tmp_out}/missing"

    ok = check_tables(spark, [TableCheck("t", full, schemas.STATES)], "failed")
    assert [tuple(r) for r in ok.collect()] == [("t", 1, True)]
    for path, schema, count in [(empty_flat, schemas.STATES, 0), (empty_parts, schemas.TEMPERATURES, 0),
                                (missing, schemas.STATES, None)]:
        with pytest.raises(DataQualityError, match="Loading dimension data failed") as err:
            check_tables(spark, [TableCheck("full", full, schemas.STATES), TableCheck("t", path, schema)],
                         "Loading dimension data failed")
        assert err.value.report == [("full", 1, True), ("t", count, False)]


def test_star_schema_writes_three_tables_and_reports(spark, sf001, tmp_out):
    report = warehouse.build_star_schema(
        spark,
        tables.read_arrivals(spark, sf001),
        tables.read_demographics(spark, sf001),
        tables.read_temperatures(spark, sf001),
        tmp_out,
    )
    got = {r.table_name: (r.row_count, r.passed) for r in report.collect()}
    con = duck(sf001)
    from arrivals_mart.plans.fact_sql import with_warehouse

    expected = dict(con.sql(with_warehouse(
        "SELECT 'temperature_us_states', count(*) FROM t UNION ALL SELECT 'us_states', count(*) FROM s "
        "UNION ALL SELECT 'immigration_data', count(*) FROM f")).fetchall())
    assert got == {k: (v, True) for k, v in expected.items()}
    paths = warehouse.WarehousePaths(tmp_out)
    assert os.path.isdir(_local(paths.fact) + "/state=FL")


def _files(root: str) -> dict[str, float]:
    out = {}
    for d, _, names in os.walk(_local(root)):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(d, n)
                out[p] = os.path.getmtime(p)
    return out


def test_refresh_replaces_only_chosen_months(spark, sf001, tmp_out):
    path = f"{tmp_out}/fact"
    arrivals = tables.read_arrivals(spark, sf001)
    states = tables.read_demographics(spark, sf001)
    from arrivals_mart.operators.dimensions import build_states

    states = build_states(states)
    facts.write_arrivals_fact(facts.arrival_rows(arrivals, states), path, warehouse.REFRESHABLE_FACT_PARTITIONS)
    before = _files(path)
    full = normalized(parquet_tables.read_arrivals_fact(spark, path).drop("person_id").collect())
    # A state folder that no rebuilt row writes must disappear from a refreshed month.
    stray = _local(path) + "/arrival_year=2016/arrival_month=4/state=ZZ"
    os.makedirs(stray)
    pd.DataFrame({"departure_date": [None]}).to_parquet(stray + "/part-stray.parquet")

    periods = [(2016, 4), (2016, 7)]
    first = warehouse.refresh_arrival_months(spark, arrivals, states, path, periods)
    first_rows = normalized(first.drop("person_id").collect())
    second = warehouse.refresh_arrival_months(spark, arrivals, states, path, periods)
    assert normalized(second.drop("person_id").collect()) == first_rows
    assert not os.path.exists(stray)

    after = _files(path)
    untouched = {p: t for p, t in before.items() if "arrival_month=4/" not in p and "arrival_month=7/" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    whole = parquet_tables.read_arrivals_fact(spark, path)
    assert normalized(whole.drop("person_id").collect()) == full
    ids = whole.select("person_id")
    assert ids.where("person_id IS NULL").count() == 0
    assert ids.distinct().count() == whole.count()
    top = ids.agg({"person_id": "max"}).first()[0]
    assert facts.next_person_id(spark, path, scan_if_missing=False) > top


def test_refresh_refuses_a_fact_without_month_folders(spark, sf001, tmp_out):
    from arrivals_mart.operators.dimensions import build_states

    arrivals = tables.read_arrivals(spark, sf001)
    states = build_states(tables.read_demographics(spark, sf001))
    path = f"{tmp_out}/fact"
    facts.write_arrivals_fact(facts.arrival_rows(arrivals, states), path)
    assert facts.fact_layout(spark, path) == ["state", "arrival_month"]
    with pytest.raises(ValueError, match="arrival_year, arrival_month first"):
        warehouse.refresh_arrival_months(spark, arrivals, states, path, [(2016, 4)])


REVISION_COLUMNS = ["cicid", "source_file", "dtadfile", "depdate"]


def _records(spark, rows):
    full = [tuple(dict(zip(REVISION_COLUMNS, r)).get(f.name) for f in schemas.RAW_ARRIVALS.fields) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_ARRIVALS)


# Deliveries made up for the test: repeated, re-delivered and undated records.
DELIVERIES = [
    (1, "i94_apr16_sub", "20160401", None),
    (1, "i94_apr16_sub_r1", "20160420", 20560.0),
    (2, "i94_apr16_sub", None, None),
    (2, "i94_may16_sub", "20160501", 20570.0),
    (3, "i94_apr16_sub", "20160402", None),
    (3, "i94_apr16_sub", "20160402", None),
    (3, "i94_apr16_sub_r1", "20160402", 20580.0),
    (4, "i94_apr16_sub", None, 1.0),
    (4, "i94_apr16_sub_r1", None, 2.0),
    (2_000_001, "i94_dec16_sub", "20161201", None),
]


def _brute_force(rows):
    best = {}
    for r in rows:
        key = (r[2] is not None, r[2] or "", r[1])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


def test_reports_from_the_written_warehouse_equal_the_direct_queries(spark, sf001, tmp_out):
    from arrivals_mart import jobs
    from arrivals_mart.plans import reports

    warehouse.build_star_schema(
        spark,
        tables.read_arrivals(spark, sf001),
        tables.read_demographics(spark, sf001),
        tables.read_temperatures(spark, sf001),
        f"{tmp_out}/wh",
    )
    names = list(reports.REPORTS)
    assert reports.publish_reports(spark, f"{tmp_out}/wh", f"{tmp_out}/reports") == names
    for name in names:
        written = spark.read.parquet(f"{tmp_out}/reports/{name}")
        direct = getattr(jobs, name)(spark, sf001)
        assert written.columns == direct.columns
        # A sketch's quantiles depend on how rows are split; their groups and counts don't.
        exact = written.columns[:2] if name.startswith("approx_") else written.columns
        assert normalized(written.select(exact).collect()) == normalized(direct.select(exact).collect())


def test_a_failed_check_or_report_leaves_earlier_reports_alone(spark, sf001, tmp_out, monkeypatch):
    from arrivals_mart.plans import reports

    raw = [read(spark, sf001) for read in (tables.read_arrivals, tables.read_demographics, tables.read_temperatures)]
    places = (f"{tmp_out}/wh", f"{tmp_out}/reports")
    names = ["visa_mix", "monthly_arrivals"]
    first = reports.publish_warehouse(spark, *raw, *places, names).collect()
    assert [r.report for r in first] == names and all(r.row_count > 0 for r in first)
    before = {n: normalized(spark.read.parquet(f"{places[1]}/{n}").collect()) for n in names}
    with pytest.raises(DataQualityError, match="Loading fact data failed"):
        reports.publish_warehouse(spark, raw[0].limit(0), *raw[1:], *places, names)
    with monkeypatch.context() as patch:
        patch.setitem(reports.REPORTS, "monthly_arrivals", lambda w: w.fact.selectExpr("raise_error('stopped') AS x"))
        with pytest.raises(Exception, match="stopped"):
            reports.publish_warehouse(spark, raw[0].limit(500), *raw[1:], *places, names)
    assert before == {n: normalized(spark.read.parquet(f"{places[1]}/{n}").collect()) for n in names}
    assert reports.publish_warehouse(spark, *raw, *places, names).collect() == first


def test_record_table_starts_anew_in_each_run(spark, tmp_out):
    from arrivals_mart import jobs

    # The same input path holds fewer records in the second run.
    for rows in (DELIVERIES, DELIVERIES[:2]):
        _records(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{tmp_out}/arrivals.parquet")
        assert jobs.merge_arrival_revisions(spark, tmp_out).count() == len({r[0] for r in rows})


def test_gate_logs_each_path_before_checking_it(spark, tmp_out, caplog):
    import logging

    present = f"{tmp_out}/present"
    parquet_tables.write_table(spark.createDataFrame([("a", "A", 1, 1, 2, 0)], schemas.STATES), present)
    checks = [TableCheck("first", present, schemas.STATES), TableCheck("second", f"{tmp_out}/gone", schemas.STATES)]
    with caplog.at_level(logging.WARNING, logger="arrivals_mart.operators.quality"):
        with pytest.raises(DataQualityError):
            check_tables(spark, checks, "Loading dimension data failed")
    messages = [r.getMessage() for r in caplog.records]
    assert any(present in m for m in messages) and any(f"{tmp_out}/gone" in m for m in messages)
    first = next(i for i, m in enumerate(messages) if present in m)
    second = next(i for i, m in enumerate(messages) if f"{tmp_out}/gone" in m)
    assert first < second


def test_gate_reports_a_corrupt_table_as_unreadable(spark, tmp_out):
    corrupt = _local(f"{tmp_out}/corrupt")
    os.makedirs(corrupt)
    with open(os.path.join(corrupt, "part-0.parquet"), "wb") as f:
        f.write(b"not parquet at all")  # made up for the test: a damaged data file
    with pytest.raises(DataQualityError) as err:
        check_tables(spark, [TableCheck("t", corrupt, schemas.STATES)], "Loading dimension data failed")
    assert err.value.report == [("t", None, False)]


def test_rejection_report_without_rejected_or_any_records(spark, tmp_out):
    from arrivals_mart.plans import records

    states = spark.createDataFrame([("Florida", "FL")], "state string, state_code string")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW_ARRIVALS.fields)
    good = [tuple({"cicid": 1, "i94mode": 1.0, "i94addr": "FL"}.get(f.name) for f in schemas.RAW_ARRIVALS.fields)]
    for rows, expected in ((good, [("accepted", 1)]), ([], [])):
        report = records.quarantine_rejected(spark, spark.createDataFrame(rows, fields), states, f"{tmp_out}/rejected")
        assert [tuple(r) for r in report.collect()] == expected
