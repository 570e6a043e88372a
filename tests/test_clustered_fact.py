"""The clustered copy of the fact: same rows, and files that filters on any of its columns skip."""

from __future__ import annotations

import glob
import statistics

import pyarrow.parquet as pq
import pytest

from arrivals_mart import jobs, schemas
from arrivals_mart.plans import clustered_fact
from arrivals_mart.sources.parquet_tables import read_table


def local(path: str) -> str:
    return path.removeprefix("file:")


@pytest.fixture(scope="module")
def written(spark, sf001):
    return jobs.build_arrivals_fact(spark, sf001)


def test_same_rows_and_little_waste(spark, written, tmp_out):
    report = clustered_fact.cluster_fact(spark, written, tmp_out).collect()
    copy = read_table(spark, tmp_out, schemas.ARRIVALS_FACT)
    total = written.count()
    assert copy.count() == total and copy.exceptAll(written).isEmpty()

    # What the files' own statistics let a reader skip, worked out file by file.
    ranges = {c: [] for c in clustered_fact.COLUMNS}
    for file in glob.glob(f"{local(tmp_out)}/*.parquet"):
        table = pq.read_table(file, columns=list(ranges))
        for column, found in ranges.items():
            values = [str(v) for v in table[column].to_pylist() if v is not None]
            if values:
                found.append((min(values), max(values), table.num_rows))
    for r in report:
        assert r.rows_read == sum(n for low, high, n in ranges[r.column_name] if low <= r.value <= high)
        assert r.matching_rows <= r.rows_read <= total
    for column in ranges:
        waste = [(r.rows_read - r.matching_rows) / (total - r.matching_rows) for r in report if r.column_name == column]
        assert statistics.fmean(waste) < 0.3
    assert sum(r.matching_rows for r in report if r.column_name == "state") == total


def test_missing_values_one_hot_value_and_no_rows(spark, tmp_out):
    def fact(rows):
        """Made-up rows: (state, visa category, person id)."""
        names = ("state", "visa_categories", "person_id")
        full = [[dict(zip(names, row, strict=True)).get(n) for n in schemas.ARRIVALS_FACT.names] for row in rows]
        return spark.createDataFrame(full, schemas.ARRIVALS_FACT)

    hot = fact([("FL", "Pleasure", i) for i in range(2000)] + [("NY", None, 2000), (None, None, 2001)])
    counts = clustered_fact.value_counts(hot)
    clustered_fact.write_clustered(hot, tmp_out, counts, files=8)
    copy = read_table(spark, tmp_out, schemas.ARRIVALS_FACT)
    assert copy.exceptAll(hot).isEmpty() and copy.count() == 2002
    sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{local(tmp_out)}/*.parquet")]
    assert len(sizes) <= 8 and max(sizes) < 1000
    assert {(r.value, r.matching_rows) for r in clustered_fact.rows_read(copy, counts).collect()} == {
        ("FL", 2000), ("NY", 1), ("Pleasure", 2000)
    }
    assert clustered_fact.cluster_fact(spark, fact([]), f"{tmp_out}/none").collect() == []
