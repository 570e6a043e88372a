"""Every query with a SQL statement returns the rows DuckDB computes from the
same raw tables, on the regular tables and on the odd copy (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from arrivals_mart import jobs
from arrivals_mart.plans import (
    demographics,
    fact_changes,
    fact_sql,
    records,
)
from tests.conftest import assert_same_rows, duck

# Jobs whose rows carry a person_id without a fixed value: compare the rest.
FACT_CASES = ["build_arrivals_fact", "read_arrivals_fact_folder"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", FACT_CASES)
def test_fact_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, duck(root), fact_sql.ARRIVALS_FACT_SQL, drop=("person_id",))
    ids = df.select("person_id")
    assert ids.where("person_id IS NULL").count() == 0
    assert ids.distinct().count() == df.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivered_fact_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = jobs.apply_monthly_deliveries(spark, root)
    assert_same_rows(df, duck(root), jobs.APPLY_MONTHLY_DELIVERIES_SQL, drop=("person_id",))
    assert df.where("person_id IS NOT NULL").select("person_id").distinct().count() == df.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_rows_fact_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = jobs.build_arrivals_fact_all_rows(spark, root)
    assert_same_rows(df, duck(root), fact_sql.ARRIVALS_FACT_ALL_ROWS_SQL, drop=("person_id",))
    assert df.select("person_id").distinct().count() == df.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stable_keys_match_fact_and_are_unique(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = jobs.stable_arrival_keys(spark, root)
    assert_same_rows(df, duck(root), fact_sql.ARRIVALS_FACT_SQL, drop=("arrival_key",))
    assert df.where("arrival_key IS NULL").count() == 0
    assert df.select("arrival_key").distinct().count() == df.count()
    again = jobs.stable_arrival_keys(spark, root).repartition(3)
    assert sorted(r[0] for r in again.select("arrival_key").collect()) == sorted(
        r[0] for r in df.select("arrival_key").collect()
    )
