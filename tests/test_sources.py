"""Round trips of the file readers and writers on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from arrivals_mart import schemas
from arrivals_mart.operators import facts
from arrivals_mart.sources import csv_files, parquet_tables

NAN = float("nan")


def _raw(spark, rows):
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schemas.RAW_ARRIVALS.fields) for r in rows], schemas.RAW_ARRIVALS
    )


def _same(a, b):
    def norm(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    return sorted(map(norm, a), key=str) == sorted(map(norm, b), key=str)


DEMOGRAPHICS_CSV = (
    # Made up for the test; headers in a shuffled order, one row with a trailing space.
    "Race;Count;State Code;City;State;Median Age;Male Population;Female Population;Total Population;"
    "Number of Veterans;Foreign-born;Average Household Size\n"
    "White;120;CA;Alder;California;33.5;100;110;210;5;20;2.5\n"
    "White;120;CA;Alder;California;33.5;100;110;210;5;20;2.5\n"
    "Asian;7;NY;São Paulo Park;New York ;40.1;;;100;;n/a;\n"
)


def test_demographics_csv_binds_by_header(spark, tmp_out):
    path = os.path.join(tmp_out, "demo.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(DEMOGRAPHICS_CSV)
    df = csv_files.read_demographics_csv(spark, path)
    assert df.schema == schemas.CITY_DEMOGRAPHICS
    got = sorted(map(tuple, df.collect()), key=str)
    assert got == sorted(
        [
            ("Alder", "California", 33.5, 100, 110, 210, 5, 20, 2.5, "CA", "White", 120),
            ("Alder", "California", 33.5, 100, 110, 210, 5, 20, 2.5, "CA", "White", 120),
            ("São Paulo Park", "New York ", 40.1, None, None, 100, None, None, None, "NY", "Asian", 7),
        ],
        key=str,
    )


def test_csv_keeps_doubled_quotes_and_rejects_a_second_header_order(spark, tmp_out):
    os.makedirs(os.path.join(tmp_out, "temps"))
    with open(os.path.join(tmp_out, "temps", "a.csv"), "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,State,Country\n")
        f.write('2012-04-01,13.5,0.2,"The ""Big"", State",United States\n')
    row = csv_files.read_temperatures_csv(spark, os.path.join(tmp_out, "temps")).first()
    assert (row.State, row.Country) == ('The "Big", State', "United States")
    with open(os.path.join(tmp_out, "temps", "b.csv"), "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,Country,State\n2012-04-01,1.0,0.2,United States,Ohio\n")
    with pytest.raises(Exception, match="CSV header"):
        csv_files.read_temperatures_csv(spark, os.path.join(tmp_out, "temps")).collect()


def test_demographics_csv_missing_header_is_an_error(spark, tmp_out):
    path = os.path.join(tmp_out, "bad.csv")
    with open(path, "w") as f:
        f.write("City;State\nA;B\n")
    with pytest.raises(ValueError, match="missing header"):
        csv_files.read_demographics_csv(spark, path)


def test_temperatures_csv(spark, tmp_out):
    path = os.path.join(tmp_out, "temps.csv")
    with open(path, "w") as f:
        f.write("dt,AverageTemperature,AverageTemperatureUncertainty,State,Country\n")
        f.write('2012-04-01,13.5,0.2,"Georgia (State)",United States\n')
        f.write("2012-05-01,,,California,United States\n")
        f.write('2012-06-01,abc,0.1,"Quebec, North",Canada\n')
    df = csv_files.read_temperatures_csv(spark, path)
    assert df.schema == schemas.STATE_TEMPERATURES
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [
            (dt.date(2012, 4, 1), 13.5, 0.2, "Georgia (State)", "United States"),
            (dt.date(2012, 5, 1), None, None, "California", "United States"),
            (dt.date(2012, 6, 1), None, 0.1, "Quebec, North", "Canada"),
        ],
        key=str,
    )


def test_fact_folder_recovers_partitions_and_ignores_stray_files(spark, tmp_out):
    rows = [
        (2016, 4, "FL", None, None, 30, "Business", "F", None, 1),
        (2016, None, " NY", None, None, None, "Student", None, None, 2),
        (2016, 7, None, None, None, None, "Pleasure", "M", None, 3),
    ]
    fact = spark.createDataFrame(rows, schemas.ARRIVALS_FACT)
    path = f"{tmp_out}/fact"
    facts.write_fact_table(fact, path)
    with open(os.path.join(path, "README.txt"), "w") as f:
        f.write("not data")
    back = parquet_tables.read_arrivals_fact(spark, path)
    assert back.schema == schemas.ARRIVALS_FACT
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_empty_partitioned_folder_reads_as_zero_rows(spark, tmp_out):
    path = f"{tmp_out}/empty"
    facts.write_fact_table(spark.createDataFrame([], schemas.ARRIVALS_FACT), path)
    assert parquet_tables.read_arrivals_fact(spark, path).count() == 0
