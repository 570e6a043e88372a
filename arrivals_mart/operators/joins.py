"""Joins against small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped to every executor; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`dim` marked for broadcast if it holds at most `max_rows` rows, else unchanged.

    The count runs one cheap job over the dimension. A dimension above the bound
    is joined by Spark's shuffle join instead, so nothing unbounded is broadcast.
    """
    rows = dim.count()
    return F.broadcast(dim) if rows <= max_rows else dim


def known_codes(states: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The distinct state codes of a states dimension, ready to join as a lookup."""
    codes = states.select(F.col("state_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return bounded_broadcast(codes, max_rows)


def keep_known_states(
    df: DataFrame, state_col: str, states: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows whose `state_col` equals a state code of `states` exactly (a semi join).

    A semi join never repeats a row, even if a code appears on several states rows.
    """
    codes = known_codes(states, max_rows)
    return df.join(codes, F.col(state_col) == F.col("_code"), "left_semi")
