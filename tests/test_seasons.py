"""Seasons of steady arrivals against a search over all ways to split short calendars."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from arrivals_mart import jobs, schemas
from arrivals_mart.plans import seasons

FIRST = dt.date(2016, 3, 1)


def fact(spark, daily: dict[str, list[int]]):
    """A fact with so many arrivals per state and day."""
    rows = [
        {"state": state, "arrival_date": FIRST + dt.timedelta(day)}
        for state, counts in daily.items() for day, n in enumerate(counts) for _ in range(n)
    ]
    return spark.createDataFrame([[r.get(n) for n in schemas.ARRIVALS_FACT.names] for r in rows], schemas.ARRIVALS_FACT)


def all_splits(n: int, shortest: int):
    for k in range(n // shortest):
        for inner in itertools.combinations(range(1, n), k):
            edges = [0, *inner, n]
            if all(b - a >= shortest for a, b in itertools.pairwise(edges)):
                yield edges[:-1]


def total_cost(x, starts, cost):
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(x)) / (len(x) - 1) / 2
    parts = [x[a:b] for a, b in itertools.pairwise([*starts, len(x)])]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + cost * math.log(len(x)) * noise * len(starts)


@pytest.mark.parametrize("seed", range(12))
def test_least_cost_of_all_splits(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(4, 17))
    x = draw.integers(0, 4, n).astype(float) + np.where(np.arange(n) > n // 2, seed % 4, 0)
    costs = [(round(total_cost(x, s, 1.0), 7), len(s), s) for s in all_splits(n, 2)]
    assert seasons.season_starts(x, shortest=2, cost=1.0) == min(costs)[2]


def test_equal_days_are_one_season_and_short_calendars_too():
    assert seasons.season_starts(np.zeros(60)) == [0]
    assert seasons.season_starts(np.arange(13.0) * 100) == [0]
    assert abs(seasons.without_weekdays(np.array([5, 1, 1, 1, 1, 9, 9] * 4))).max() == 0


def test_planted_shift_is_found_and_steady_states_stay_whole(spark):
    week = [3, 2, 2, 3, 2, 6, 7]
    shifted = [week[d % 7] + (8 if 40 <= d < 75 else 0) + d % 2 for d in range(120)]
    steady = [week[d % 7] + d % 2 for d in range(120)]
    undated = spark.createDataFrame([[None] * len(schemas.ARRIVALS_FACT)], schemas.ARRIVALS_FACT)
    found = seasons.arrival_seasons(fact(spark, {"HI": shifted, "NY": steady}).unionByName(undated)).collect()
    assert [r.season for r in found if r.state == "NY"] == [1]
    hawaii = sorted((r for r in found if r.state == "HI"), key=lambda r: r.season)
    assert [(r.first_day - FIRST).days for r in hawaii] == [0, 40, 75]
    assert [(r.last_day - FIRST).days for r in hawaii] == [39, 74, 119]
    assert [r.peak for r in hawaii] == [False, True, False]
    assert [r.arrivals for r in hawaii] == [sum(shifted[:40]), sum(shifted[40:75]), sum(shifted[75:])]
    assert hawaii[1].arrivals_per_day == sum(shifted[40:75]) / 35


def test_no_dated_arrivals(spark):
    assert seasons.arrival_seasons(fact(spark, {})).collect() == []


def test_seasons_cover_the_calendar(spark, odd):
    states = {}
    for r in sorted(jobs.arrival_seasons_by_state(spark, odd).collect(), key=lambda r: (r.state, r.season)):
        states.setdefault(r.state, []).append(r)
    calendars = {(rows[0].first_day, rows[-1].last_day) for rows in states.values()}
    assert len(calendars) == 1 and all(sum(r.peak for r in rows) == 1 for rows in states.values())
    for rows in states.values():
        assert all((b.first_day - a.last_day).days == 1 for a, b in itertools.pairwise(rows))
    dated = jobs.fact_of(spark, odd).where("arrival_date IS NOT NULL").count()
    assert sum(r.arrivals for rows in states.values() for r in rows) == dated
