"""The three raw inputs as Parquet tables in one folder.

`<root>/arrivals.parquet`, `<root>/city_demographics.parquet` and
`<root>/state_temperatures.parquet`, read with their declared schemas so no
inference pass runs and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivals_mart import schemas


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_ARRIVALS).parquet(_path(root, "arrivals"))


def read_demographics(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CITY_DEMOGRAPHICS).parquet(_path(root, "city_demographics"))


def read_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.STATE_TEMPERATURES).parquet(_path(root, "state_temperatures"))


def read_port_cities(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.PORT_CITIES).parquet(_path(root, "port_cities"))
