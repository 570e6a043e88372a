"""Seasons of steady arrivals: where the level of a state's daily arrivals really changes.

The fact is reduced to one row per state and day. Each state's calendar, a few hundred days, is then split
within one task by an exact search over all ways to split it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.workspace import checkpoint_root

SHORTEST_SEASON = 7
#: A further season must lower the squared differences by so many times ln(days) x the daily noise.
SEASON_COST = 3.0
SEASONS_SCHEMA = (
    "state string, season int, first_day date, last_day date, arrivals bigint, arrivals_per_day double, peak boolean"
)


def without_weekdays(arrivals: np.ndarray) -> np.ndarray:
    """Daily arrivals less the mean of their weekday."""
    weekday = np.arange(len(arrivals)) % 7
    days = np.bincount(weekday, minlength=7)
    return arrivals - (np.bincount(weekday, arrivals, minlength=7) / np.maximum(days, 1))[weekday]


def season_starts(x: np.ndarray, shortest: int = SHORTEST_SEASON, cost: float = SEASON_COST) -> list[int]:
    """Where the seasons of least total cost start; on a tie the fewest, then the earliest.

    Works backwards: `best[s]` is the least cost of splitting the days from s on.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    penalty = cost * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    # Sums are rounded; costs closer than this are equal.
    same = 1e-10 * squares[-1]
    best, seasons, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + penalty + best[ends]
        tied = ends[total <= total.min() + same]
        end = tied[np.argmin(seasons[tied])]
        best[start], seasons[start], following[start] = total[end - start - shortest], seasons[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def arrival_seasons(fact: DataFrame) -> DataFrame:
    """One row per season of each state with dated arrivals.

    The calendar runs from the first to the last arrival date of the whole fact. Columns: season (1, 2, ... by
    date), first_day, last_day, arrivals, arrivals_per_day, and peak, true for the state's season with most
    arrivals per day, the earliest on a tie. Without dated arrivals there are no rows.
    """
    checkpoint_root(fact.sparkSession)
    dated = fact.where(F.col("arrival_date").isNotNull())
    daily = dated.groupBy("state", "arrival_date").agg(F.count("*").alias("arrivals")).checkpoint()
    first, last = daily.agg(F.min("arrival_date"), F.max("arrival_date")).first()
    days = 0 if first is None else (last - first).days + 1

    def split(state: pd.DataFrame) -> pd.DataFrame:
        arrivals = np.zeros(days, np.int64)
        arrivals[state["day"]] = state["arrivals"]
        starts = np.array(season_starts(without_weekdays(arrivals)))
        ends = np.append(starts[1:], days)
        total = np.add.reduceat(arrivals, starts)
        per_day = total / (ends - starts)
        return pd.DataFrame(
            {
                "state": state["state"].iloc[0],
                "season": np.arange(1, len(starts) + 1),
                "first_day": [first + dt.timedelta(int(s)) for s in starts],
                "last_day": [first + dt.timedelta(int(e) - 1) for e in ends],
                "arrivals": total,
                "arrivals_per_day": per_day,
                "peak": np.arange(len(starts)) == np.argmax(per_day),
            }
        )

    numbered = daily.select("state", F.datediff("arrival_date", F.lit(first).cast("date")).alias("day"), "arrivals")
    return numbered.groupBy("state").applyInPandas(split, SEASONS_SCHEMA)
