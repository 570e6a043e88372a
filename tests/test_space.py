"""Work on whole arrival records leaves little behind: no uncompressed copies of tables in the shared folder."""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from arrivals_mart import schemas
from arrivals_mart.operators import history
from arrivals_mart.operators.facts import arrival_rows, write_arrivals_fact
from arrivals_mart.plans import deliveries
from arrivals_mart.plans import file_profile
from arrivals_mart.workspace import checkpoint_root


def size(path: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(path.removeprefix("file:")) for f in names)


@pytest.fixture()
def records(spark):
    """20,000 made-up records of one month."""
    given = {
        "cicid": F.col("id"), "admnum": F.col("id") % 9_000, "source_file": F.lit("jan"), "i94yr": F.lit(2016.0),
        "i94mon": F.lit(1.0), "i94mode": F.lit(1.0), "i94addr": F.lit("FL"), "arrdate": 20454.0 + F.col("id") % 30,
        "i94bir": F.col("id") % 70, "dtadfile": F.lit("20160131"),
    }
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_ARRIVALS.fields]
    return spark.range(20_000).select(*columns)


def later(records):
    """Every hundredth record again, with a departure."""
    return records.where("cicid % 100 = 0").withColumns(
        {"source_file": F.lit("jan_r1"), "depdate": F.lit(20500.0), "dtadfile": F.lit("20160301")}
    )


def test_adding_to_the_history_leaves_little_beside_the_table(spark, records, tmp_out):
    before = size(checkpoint_root(spark))
    for delivery in (records, later(records), later(records)):
        history.add_to_history(spark, delivery, f"{tmp_out}/history")
    assert history.read_history(spark, f"{tmp_out}/history").count() == 20_200
    assert size(checkpoint_root(spark)) - before < 4 * size(f"{tmp_out}/history")


def test_a_delivery_leaves_little_beside_the_store(spark, records, tmp_out):
    states = spark.createDataFrame([("Florida", "FL", 1, 1, 2, 0)], schemas.STATES)
    before = size(checkpoint_root(spark))
    deliveries.apply_delivery(spark, records, states, f"{tmp_out}/store")
    assert size(checkpoint_root(spark)) - before < 5 * size(f"{tmp_out}/store")


def test_a_file_profile_counts_each_column_for_itself(records, capsys):
    file_profile.profile_files(records).explain()
    assert "Generate" not in capsys.readouterr().out
