"""Physical plans: predicates reach the scan, the state lookup is broadcast,
partitions are pruned and no Python runs in the relational jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from arrivals_mart import jobs
from arrivals_mart.operators import facts
from arrivals_mart.plans import monthly
from arrivals_mart.sources import parquet_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_build_pushes_filters_prunes_columns_and_broadcasts(spark, sf001):
    plan = plan_of(jobs.monthly_arrivals(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "EqualTo(i94mode,1.0)" in plan and "IsNotNull(i94addr)" in plan
    scan = plan.split("arrivals.parquet]")[1].split("ReadSchema: ")[1].splitlines()[0]
    assert scan.count(":") == 9  # the nine columns the fact uses, of 23
    assert "SortMergeJoin" not in plan


def test_given_states_reach_both_scans(spark, sf001):
    plan = plan_of(jobs.monthly_arrivals_given_states(spark, sf001))
    assert plan.count("In(i94addr, [FL,HI,NY])") == 1
    assert "In(state_code, [FL,HI,NY])" in plan


def test_temperature_year_is_a_pushed_range(spark, sf001):
    plan = plan_of(jobs.temperatures_of(spark, sf001))
    assert "GreaterThanOrEqual(dt,2012-01-01)" in plan and "LessThan(dt,2013-01-01)" in plan


def test_state_filter_prunes_fact_partitions(spark, sf001, tmp_out):
    path = f"{tmp_out}/fact"
    facts.write_fact_table(jobs.fact_of(spark, sf001), path)
    plan = plan_of(monthly.monthly_arrivals(parquet_tables.read_arrivals_fact(spark, path), ["FL"]))
    assert "PartitionFilters: [isnotnull(state" in plan and "(state#" in plan


@pytest.mark.parametrize(
    "name",
    ["build_arrivals_fact", "state_month_summary", "temperature_vs_arrivals", "top_visited_states",
     "peak_arrival_weeks", "duplicate_collapse_report", "approx_age_quartiles_by_state", "race_mix_by_state"],
)
def test_no_python_in_relational_jobs(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_lookup_over_the_broadcast_bound_joins_by_shuffle_with_the_same_rows(spark, sf001):
    from arrivals_mart.operators.dimensions import build_states
    from arrivals_mart.operators.joins import keep_known_states
    from arrivals_mart.sources import tables
    from tests.conftest import normalized

    raw = tables.read_arrivals(spark, sf001).select("cicid", "i94addr")
    states = build_states(tables.read_demographics(spark, sf001))
    small = keep_known_states(raw, "i94addr", states)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = keep_known_states(raw, "i94addr", states, max_rows=0)
        plan = plan_of(large)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin LeftSemi" in plan
        assert normalized(large.collect()) == normalized(small.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
