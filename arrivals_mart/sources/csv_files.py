"""Header-bound CSV readers for the demographics and temperature files.

Both files are read as text and each column is picked by its header name, then
converted with `try_cast`. A declared CSV schema would bind by position and
ignore the header, which silently scrambles a file with reordered columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_mart import schemas

TEMPERATURE_HEADERS = {name: name for name in schemas.STATE_TEMPERATURES.names}


def _read_by_header(
    spark: SparkSession,
    path: str,
    sep: str,
    target: T.StructType,
    headers: Mapping[str, str],
) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        # A file whose header order differs from the first one's is an error, not swapped values.
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = set(raw.columns)
    missing = [headers[f.name] for f in target.fields if headers[f.name] not in present]
    if missing:
        raise ValueError(f"{path}: missing header(s) {missing}")
    cols = []
    for field in target.fields:
        source = F.col(f"`{headers[field.name]}`")
        if not isinstance(field.dataType, T.StringType):
            source = source.try_cast(field.dataType)
        cols.append(source.alias(field.name))
    return raw.select(*cols)


def read_demographics_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """City demographics from a `;`-separated file with a header, in any column order."""
    return _read_by_header(spark, path, sep, schemas.CITY_DEMOGRAPHICS, schemas.DEMOGRAPHICS_HEADERS)


def read_temperatures_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Monthly state temperatures from a comma-separated file with a header."""
    return _read_by_header(spark, path, sep, schemas.STATE_TEMPERATURES, TEMPERATURE_HEADERS)
