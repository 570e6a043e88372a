"""Readers and writers: Parquet tables, JSON Lines, CSV and SAS files."""

from arrivals_mart.sources.csv_files import read_demographics_csv, read_temperatures_csv
from arrivals_mart.sources.parquet_tables import (
    read_arrivals_fact,
    read_table,
    write_table,
)
from arrivals_mart.sources.tables import read_arrivals, read_demographics, read_temperatures

__all__ = [
    "read_arrivals",
    "read_arrivals_fact",
    "read_demographics",
    "read_demographics_csv",
    "read_table",
    "read_temperatures",
    "read_temperatures_csv",
    "write_table",
]
