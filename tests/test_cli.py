"""The command line runs jobs and writes their results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from arrivals_mart.__main__ import main


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"monthly_arrivals", "build_star_schema", "top_visited_states"} <= set(names)


def test_query_writes_the_result(spark, data_dir, tmp_out):
    out = os.path.join(tmp_out, "visa")
    assert main(["query", "visa_mix", "--raw", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r.visa_categories for r in rows) == ["Business", "Pleasure", "Student"]
    assert abs(sum(r.share for r in rows) - 1) < 1e-9


def test_sql_over_a_written_warehouse(spark, data_dir, tmp_out):
    raw = os.path.join(data_dir, "sf0.001")
    wh, out = os.path.join(tmp_out, "wh"), os.path.join(tmp_out, "sql")
    assert main(["build", "--raw", raw, "--out", wh]) == 0
    statement = (
        "SELECT f.state, s.state AS name, count(*) AS arrivals FROM immigration_data f "
        "JOIN us_states s ON s.state_code = f.state GROUP BY f.state, s.state"
    )
    assert main(["sql", statement, "--warehouse", wh, "--out", out]) == 0
    got = {r.state: r.arrivals for r in spark.read.parquet(out).collect()}
    from arrivals_mart import jobs

    fact = jobs.fact_of(spark, raw)
    assert sum(got.values()) == fact.count()


def test_stream_command_processes_what_is_there(spark, data_dir, tmp_out):
    from arrivals_mart import jobs
    from arrivals_mart.sources import tables
    from tests.conftest import normalized

    raw = os.path.join(data_dir, "sf0.001")
    incoming = os.path.join(tmp_out, "incoming")
    tables.read_arrivals(spark, raw).write.partitionBy("source_file").json(incoming)
    out = os.path.join(tmp_out, "monthly")
    args = ["stream", "monthly", "--incoming", incoming, "--demographics", os.path.join(raw, "city_demographics.parquet"),
            "--out", out, "--checkpoint", os.path.join(tmp_out, "ck"), "--files-per-batch", "10"]
    assert main(args) == 0
    assert normalized(spark.read.parquet(out).collect()) == normalized(jobs.monthly_arrivals(spark, raw).collect())


def test_load_builds_the_same_warehouse_from_delivered_files(spark, data_dir, tmp_out):
    from arrivals_mart import schemas
    from arrivals_mart.sources import tables

    raw = os.path.join(data_dir, "sf0.001")
    arrivals_json = os.path.join(tmp_out, "immigration-data")
    tables.read_arrivals(spark, raw).write.partitionBy("source_file").json(arrivals_json)
    demo_csv = os.path.join(tmp_out, "demographics")
    headers = schemas.DEMOGRAPHICS_HEADERS
    (
        tables.read_demographics(spark, raw)
        .select(*[F.col(c).alias(headers[c]) for c in reversed(list(headers))])
        .write.option("header", True).option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(demo_csv)
    )
    temps_csv = os.path.join(tmp_out, "temperatures")
    tables.read_temperatures(spark, raw).write.option("header", True).csv(temps_csv)

    loaded, built = os.path.join(tmp_out, "loaded"), os.path.join(tmp_out, "built")
    assert main(["load", "--arrivals-json", arrivals_json, "--demographics-csv", demo_csv,
                 "--temperatures-csv", temps_csv, "--out", loaded]) == 0
    assert main(["build", "--raw", raw, "--out", built]) == 0
    for table in ("fact_tables/immigration_data.parquet", "dimension_tables/us_states.parquet",
                  "dimension_tables/temperature_us_states.parquet"):
        a = spark.read.parquet(os.path.join(loaded, table))
        b = spark.read.parquet(os.path.join(built, table))
        drop = [c for c in ("person_id",) if c in a.columns]
        assert a.drop(*drop).exceptAll(b.drop(*drop)).count() == 0
        assert a.count() == b.count()



def test_refreshable_build_then_refresh(spark, data_dir, tmp_out):
    from arrivals_mart.sources import parquet_tables

    raw = os.path.join(data_dir, "sf0.001")
    wh = os.path.join(tmp_out, "wh")
    assert main(["build", "--raw", raw, "--out", wh, "--refreshable"]) == 0
    fact = os.path.join(wh, "fact_tables", "immigration_data.parquet")
    before = parquet_tables.read_arrivals_fact(spark, fact).drop("person_id").collect()
    assert main(["refresh", "--raw", raw, "--fact", fact, "--period", "2016-04"]) == 0
    after = parquet_tables.read_arrivals_fact(spark, fact)
    from tests.conftest import normalized

    assert normalized(after.drop("person_id").collect()) == normalized(before)
    assert after.select("person_id").distinct().count() == after.count()


def test_stream_fact_from_parquet_files(spark, data_dir, tmp_out):
    from arrivals_mart import jobs
    from arrivals_mart.sources import tables
    from arrivals_mart.streaming import fact_stream
    from tests.conftest import normalized

    raw = os.path.join(data_dir, "sf0.001")
    incoming = os.path.join(tmp_out, "incoming")
    tables.read_arrivals(spark, raw).write.partitionBy("source_file").parquet(incoming)
    fact = os.path.join(tmp_out, "fact")
    args = ["stream", "fact", "--incoming", incoming, "--demographics", os.path.join(raw, "city_demographics.parquet"),
            "--out", fact, "--checkpoint", os.path.join(tmp_out, "ck"), "--format", "parquet", "--files-per-batch", "6"]
    assert main(args) == 0
    streamed = fact_stream.read_streamed_fact(spark, fact)
    expected = jobs.fact_of(spark, raw)
    assert normalized(streamed.drop("person_id").collect()) == normalized(expected.drop("person_id").collect())
    assert streamed.select("person_id").distinct().count() == streamed.count()
