"""The streaming jobs against the batch build, and the sketch-based queries
against exact values computed by brute force."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from arrivals_mart import jobs
from arrivals_mart.operators.dimensions import build_states
from arrivals_mart.sources import tables
from arrivals_mart.streaming import fact_stream, monthly_stream
from tests.conftest import normalized


def _deliver(spark, root, folder, sources):
    """One JSON file per source file, modified in name order."""
    raw = tables.read_arrivals(spark, root).where(F.col("source_file").isin(sources))
    raw.repartition("source_file").write.mode("append").partitionBy("source_file").json(folder)
    base = 1_000_000
    for i, name in enumerate(sorted(sources)):
        sub = os.path.join(folder, f"source_file={name}")
        for f in os.listdir(sub):
            os.utime(os.path.join(sub, f), (base + i, base + i))


def test_streams_match_batch_across_a_restart(spark, odd, tmp_out):
    names = sorted(r[0] for r in tables.read_arrivals(spark, odd).select("source_file").distinct().collect())
    states = build_states(tables.read_demographics(spark, odd))
    incoming, fact_path, table = f"{tmp_out}/in", f"{tmp_out}/fact", f"{tmp_out}/monthly"
    for part in (names[: len(names) // 3], names[len(names) // 3 :]):
        _deliver(spark, odd, incoming, part)
        for start in (
            lambda s: fact_stream.start_fact_stream(s, states, fact_path, f"{tmp_out}/ck_fact"),
            lambda s: monthly_stream.start_monthly_stream(s, states, table, f"{tmp_out}/ck_month"),
        ):
            start(fact_stream.arrival_file_stream(spark, incoming, files_per_batch=5)).awaitTermination()

    streamed = fact_stream.read_streamed_fact(spark, fact_path)
    batch = jobs.fact_of(spark, odd)
    assert normalized(streamed.drop("person_id").collect()) == normalized(batch.drop("person_id").collect())
    assert streamed.select("person_id").distinct().count() == streamed.count()
    assert streamed.where("person_id IS NULL").count() == 0
    monthly = monthly_stream.read_monthly_table(spark, table)
    assert normalized(monthly.collect()) == normalized(jobs.monthly_arrivals(spark, odd).collect())
    compacted = fact_stream.compact_streamed_fact(spark, fact_path, f"{tmp_out}/compact")
    assert normalized(compacted.collect()) == normalized(streamed.collect())


def test_a_small_batch_adds_one_file_to_each_folder(spark, odd, tmp_out):
    states = build_states(tables.read_demographics(spark, odd))
    incoming, fact_path, table = f"{tmp_out}/in", f"{tmp_out}/fact", f"{tmp_out}/monthly"
    tables.read_arrivals(spark, odd).coalesce(1).write.json(incoming)
    stream = fact_stream.arrival_file_stream(spark, incoming)
    fact_stream.start_fact_stream(stream, states, fact_path, f"{tmp_out}/ck_fact").awaitTermination()
    monthly_stream.start_monthly_stream(stream, states, table, f"{tmp_out}/ck_month").awaitTermination()
    for path in (fact_path, table):
        files = [f for f in spark.read.parquet(path).inputFiles() if f.endswith(".parquet")]
        assert len(files) == len({os.path.dirname(f) for f in files}) > 0


def _on_disk(query):
    """For each stateful step of a finished stream, whether RocksDB kept its state."""
    query.awaitTermination()
    return [any(m.startswith("rocksdb") for m in s.customMetrics) for s in query.lastProgress.stateOperators]


def test_streams_keep_their_state_on_disk(spark, odd, tmp_out):
    states = build_states(tables.read_demographics(spark, odd))
    tables.read_arrivals(spark, odd).coalesce(1).write.json(f"{tmp_out}/in")
    stream = fact_stream.arrival_file_stream(spark, f"{tmp_out}/in")
    assert _on_disk(fact_stream.start_fact_stream(stream, states, f"{tmp_out}/fact", f"{tmp_out}/ck_fact")) == [True]
    monthly = monthly_stream.start_monthly_stream(stream, states, f"{tmp_out}/monthly", f"{tmp_out}/ck_month")
    assert _on_disk(monthly) == [True, True]
    assert spark.conf.get(fact_stream.STATE_STORE, None) is None


def test_a_stream_begun_with_its_state_in_memory_goes_on(spark, odd, tmp_out):
    states = build_states(tables.read_demographics(spark, odd))
    first, second = tables.read_arrivals(spark, odd).randomSplit([0.5, 0.5], seed=1)

    def run(part):
        part.coalesce(1).write.mode("append").json(f"{tmp_out}/in")
        stream = fact_stream.arrival_file_stream(spark, f"{tmp_out}/in")
        return _on_disk(monthly_stream.start_monthly_stream(stream, states, f"{tmp_out}/monthly", f"{tmp_out}/ck"))

    spark.conf.set(fact_stream.STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert run(first) == [False, False]
    finally:
        spark.conf.unset(fact_stream.STATE_STORE)
    assert run(second) == [False, False]
    table = monthly_stream.read_monthly_table(spark, f"{tmp_out}/monthly")
    assert normalized(table.collect()) == normalized(jobs.monthly_arrivals(spark, odd).collect())


def _positions_ok(values, picked, q, tol=0.01):
    """picked sits at some 1-based position within tol*n of q*n in the sorted values."""
    values = sorted(values)
    n = len(values)
    target = min(max(q * n, 1), n)
    lo, hi = target - tol * n, target + tol * n
    positions = [i + 1 for i, v in enumerate(values) if v == picked]
    exact = values[max(math.ceil(q * n), 1) - 1]
    return picked == exact or any(lo <= p <= hi for p in positions)


def test_sketch_queries_are_within_tolerance(spark, sf001):
    fact = jobs.fact_of(spark, sf001).select("state", "age", "stayed_days").toPandas()
    medians = jobs.approx_median_stay_by_state(spark, sf001).toPandas().set_index("state")
    for state, g in fact[fact.stayed_days >= 0].groupby("state"):
        stays = g.stayed_days.astype(int).tolist()
        assert medians.loc[state, "completed_stays"] == len(stays)
        assert _positions_ok(stays, medians.loc[state, "median_stay"], 0.5)
    quartiles = jobs.approx_age_quartiles_by_state(spark, sf001).toPandas().set_index("state")
    for state, g in fact[fact.age.notna()].groupby("state"):
        ages = g.age.astype(int).tolist()
        row = quartiles.loc[state]
        assert row.aged == len(ages)
        assert row.age_p25 <= row.age_p50 <= row.age_p75
        for q, col in ((0.25, "age_p25"), (0.5, "age_p50"), (0.75, "age_p75")):
            assert _positions_ok(ages, row[col], q)


def test_approx_distinct_travellers_within_five_percent(spark, sf001):
    exact = jobs.distinct_travellers_by_state(spark, sf001).toPandas().set_index("state")
    approx = jobs.approx_distinct_travellers(spark, sf001).toPandas().set_index("state")
    assert sorted(exact.index) == sorted(approx.index)
    joined = pd.concat([exact, approx.add_prefix("a_")], axis=1)
    assert (joined.records == joined.a_records).all()
    assert ((joined.a_travellers - joined.travellers).abs() <= 0.05 * joined.travellers).all()


def test_replayed_batch_replaces_its_own_rows(spark, sf001, tmp_out):
    """A batch written again under the same id (a replay after a crash) leaves its rows once."""
    fact_path = f"{tmp_out}/fact"
    rows = jobs.fact_of(spark, sf001).drop("person_id").where("state IN ('FL', 'HI')")
    write = fact_stream.fact_batch_writer(fact_path, ("state", "arrival_month"))
    write(rows.where("state = 'FL'"), 0)
    write(rows, 1)
    write(rows, 1)
    back = fact_stream.read_streamed_fact(spark, fact_path)
    expected = rows.where("state = 'FL'").unionByName(rows)
    assert normalized(back.drop("person_id").collect()) == normalized(expected.collect())
    assert back.select("person_id").distinct().count() == back.count()


def test_late_and_replayed_batches_number_rows_uniquely(spark, sf001, tmp_out):
    rows = jobs.fact_of(spark, sf001).drop("person_id").where("state IN ('FL', 'HI')")
    write = fact_stream.fact_batch_writer(f"{tmp_out}/late", ("state", "arrival_month"))
    for batch_id in (524_287, 524_288, 524_288, 524_290):
        write(rows, batch_id)
    back = fact_stream.read_streamed_fact(spark, f"{tmp_out}/late")
    assert back.select("person_id").distinct().count() == back.count() == 3 * rows.count()
