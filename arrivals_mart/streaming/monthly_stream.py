"""Keep arrivals per state and month current from a stream of arrival files.

The stream drops combinations of the eight raw attributes seen before (no
watermark: no month is ever closed, so late records still count), then counts
fact rows per (state, year, month) in the state store, which is on disk. Each micro-batch emits
the complete result, a few rows per state and month, and `foreachBatch`
overwrites the result table with it, so a replayed batch writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrivals_mart.functions import to_int
from arrivals_mart.streaming.fact_stream import adaptive_planning, new_fact_attributes, state_on_disk

MONTHLY_SCHEMA = "state string, arrival_year int, arrival_month int, arrivals bigint"


def monthly_counts(stream: DataFrame, states: DataFrame) -> DataFrame:
    """Running fact rows per state, year and month of a stream of raw records."""
    attrs = new_fact_attributes(stream, states)
    keyed = attrs.select(
        F.col("i94addr").alias("state"),
        to_int("i94yr").alias("arrival_year"),
        to_int("i94mon").alias("arrival_month"),
    )
    return keyed.groupBy("state", "arrival_year", "arrival_month").agg(F.count(F.lit(1)).alias("arrivals"))


def start_monthly_stream(
    stream: DataFrame,
    states: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the monthly totals table at `table_path` current."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The result is a few rows per state and month; let AQE merge the state
        # store's many small partitions before writing, instead of a file per partition.
        with adaptive_planning(batch.sparkSession):
            batch.hint("rebalance").write.mode("overwrite").parquet(table_path)

    writer = (
        monthly_counts(stream, states)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_monthly_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(table_path)
