"""Parquet reads and writes of the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrivals_mart import schemas


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    compression: str = "snappy",
) -> None:
    """Write `df` as Parquet, replacing earlier output at `path` by default.

    A partitioned write first rebalances on the partition keys, so each task
    writes few folders and AQE splits a hot partition over several tasks instead
    of one task writing all of it.
    """
    keys = list(partition_by)
    if keys:
        df = df.hint("rebalance", *keys)
    writer = df.write.mode(mode).option("compression", compression)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


#: Folders that one task writes to at a time before it sorts its other rows by folder.
OPEN_FOLDERS = 64


@contextmanager
def folders_kept_open(session: SparkSession) -> Iterator[None]:
    """Within this block, tasks keep a file open for each folder they write to, which spares them a sort of all rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = session.conf.get(setting)
    session.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        session.conf.set(setting, before)


def replace_folders(rows: DataFrame, path: str, keys: Sequence[str], file_format: str = "parquet", **options: str) -> None:
    """Replace the folders of `path` that `rows` has rows for; all others stay as they are.

    `rows` may come from those very folders: new files take the place of the old ones only when all are written.
    Rows aren't shuffled, so each task should hold few folders, as it does after reading a partitioned table or
    after `repartitionByRange`.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
    with folders_kept_open(rows.sparkSession):
        writer.partitionBy(*keys).format(file_format).save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema.

    Partition columns come from the folder names, typed by `schema`. Only files
    named `*.parquet` are read, so stray files in the folder are ignored, and an
    empty partitioned folder reads as zero rows instead of failing on inference.
    """
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)


def read_arrivals_fact(spark: SparkSession, path: str) -> DataFrame:
    """The arrivals fact folder, with partition columns recovered from folder names."""
    return read_table(spark, path, schemas.ARRIVALS_FACT).select(*schemas.ARRIVALS_FACT.names)
