"""A profile of every column of every delivered file, so that a damaged or shifted file stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_mart import schemas


def _column_sql(field: T.StructField) -> str:
    column, text = f'"{field.name}"', isinstance(field.dataType, T.StringType)
    value = f"CASE WHEN NOT isnan({column}) THEN {column} END" if isinstance(field.dataType, T.DoubleType) else column
    number = "NULL" if text else value
    length = f"length({column})" if text else "NULL"
    return f"""
SELECT source_file, '{field.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count({value}) AS BIGINT) AS missing, CAST(count(DISTINCT {value}) AS BIGINT) AS distinct_values,
       CAST(min({number}) AS DOUBLE) AS min_value, CAST(max({number}) AS DOUBLE) AS max_value,
       CAST(min({length}) AS INTEGER) AS min_length, CAST(max({length}) AS INTEGER) AS max_length
FROM arrivals GROUP BY source_file"""


FILE_PROFILE_SQL = "\nUNION ALL".join(_column_sql(f) for f in schemas.RAW_ARRIVALS.fields if f.name != "source_file")


def profile_files(records: DataFrame, file_column: str = "source_file") -> DataFrame:
    """One row per file and column: rows, missing and distinct values, and the range of values or lengths.

    A null or NaN is missing. Distinct values are counted exactly: text by every character, numbers by value
    (so -0.0 is 0.0). Numbers have min_value and max_value, text min_length and max_length in characters.

    Each column is read and counted for itself, per value before the shuffle. A columnar table is still read only
    once, a file or value with most of the rows stays small, and a task holds the distinct values of one column
    in its part of the table, not those of all.
    """

    def counted(field: T.StructField) -> DataFrame:
        column, nothing = F.col(field.name), F.lit(None)
        text = isinstance(field.dataType, T.StringType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            column = F.when(~F.isnan(column), column + F.lit(0.0))
        values = records.select(F.col(file_column), column.alias("value"))
        return values.groupBy(file_column, "value").agg(F.count("*").alias("n")).select(
            file_column, F.lit(field.name).alias("column_name"), "n", F.col("value").isNull().alias("missing"),
            (nothing if text else F.col("value")).cast("double").alias("number"),
            (F.char_length("value") if text else nothing).cast("int").alias("length"),
        )

    found = reduce(DataFrame.unionByName, [counted(f) for f in records.schema.fields if f.name != file_column])
    return found.groupBy(file_column, "column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count(F.when(~F.col("missing"), 1)).alias("distinct_values"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"),
        F.min("length").alias("min_length"), F.max("length").alias("max_length"),
    )
