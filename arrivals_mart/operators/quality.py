"""Data-quality gates: a written table must be readable and hold at least one row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrivals_mart.schemas import QUALITY_REPORT
from arrivals_mart.sources.parquet_tables import read_table

log = logging.getLogger(__name__)

DIMENSION_FAILURE = "Loading dimension data failed"
FACT_FAILURE = "Loading fact data failed"


class DataQualityError(Exception):
    """A gate failed; `report` holds the row of every table checked."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class TableCheck:
    table_name: str
    path: str
    schema: T.StructType


def count_rows(spark: SparkSession, path: str, schema: T.StructType) -> int | None:
    """Rows in a Parquet folder, or None if it is missing or cannot be read.

    The schema is declared, so a partitioned folder without data files counts 0
    instead of failing on schema inference. Spark answers the count from Parquet
    footers, reading no column data.
    """
    try:
        return read_table(spark, path, schema).count()
    except (AnalysisException, Py4JJavaError, PySparkException) as exc:
        # A missing folder fails when the read is planned, a corrupt file when it runs.
        log.error("cannot read %s: %s", path, exc)
        return None


def check_tables(spark: SparkSession, checks: Sequence[TableCheck], failure_message: str) -> DataFrame:
    """Count each table once, in order, and report; raise if any is empty or unreadable.

    Each path is logged before it is checked. The report is complete before the
    error is raised, and the error carries it.
    """
    rows = []
    for check in checks:
        log.warning("checking %s at %s", check.table_name, check.path)
        n = count_rows(spark, check.path, check.schema)
        rows.append((check.table_name, n, bool(n)))
    if any(not passed for _, _, passed in rows):
        raise DataQualityError(failure_message, rows)
    return spark.createDataFrame(rows, QUALITY_REPORT)
