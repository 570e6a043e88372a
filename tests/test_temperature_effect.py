"""The effect of temperature against a dense least-squares solution with one row per observation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from arrivals_mart import jobs, schemas
from arrivals_mart.plans import temperature_effect

TEMPERATURES = "state_code string, month int, temperature double, readings long"


def dense(rows: pd.DataFrame) -> tuple[int, float, float]:
    """Effect and standard error from a matrix with a column per state, month and temperature."""
    levels = pd.get_dummies(rows[["state", "month"]].astype(str), dtype=float).to_numpy()
    x = np.column_stack([rows["temperature"], levels])
    inverse = np.linalg.pinv(x.T @ x)
    weights = inverse @ x.T @ rows["y"]
    left = rows["y"] - x @ weights
    free = len(rows) - np.linalg.matrix_rank(x)
    return len(rows), weights[0], np.sqrt(left @ left / free * inverse[0, 0])


def test_equals_dense_least_squares(spark, sf001):
    found = {(r.dimension, r.value, r.outcome): r[3:] for r in jobs.temperature_effect_without_season(spark, sf001).collect()}
    fact = jobs.fact_of(spark, sf001).select("state", "arrival_month", "gender", "visa_categories", "stayed_days").toPandas()
    temps = jobs.monthly_temperature_of(spark, sf001).toPandas()
    fact = fact.merge(temps, left_on=["state", "arrival_month"], right_on=["state_code", "month"]).dropna(subset="temperature")
    groups = {("all", None): fact, ("gender", "F"): fact[fact.gender == "F"], ("gender", None): fact[fact.gender.isna()],
              ("visa", "Business"): fact[fact.visa_categories == "Business"]}
    for key, rows in groups.items():
        stays = rows[rows.stayed_days >= 0].rename(columns={"stayed_days": "y"})
        monthly = rows.groupby(["state", "month"]).agg(y=("temperature", "size"), temperature=("temperature", "first")).reset_index()
        monthly["y"] = np.log(monthly["y"])
        assert found[*key, "stay"] == pytest.approx(dense(stays), rel=1e-6)
        assert found[*key, "arrivals"] == pytest.approx(dense(monthly), rel=1e-6)


def fact_rows(spark, rows):
    """Made-up fact rows: (state, month, stayed days)."""
    names = ("state", "arrival_month", "stayed_days")
    full = [[dict(zip(names, row, strict=True)).get(n) for n in schemas.ARRIVALS_FACT.names] for row in rows]
    return spark.createDataFrame(full, schemas.ARRIVALS_FACT)


def overall(fact, temps):
    found = temperature_effect.temperature_effect(fact, temps).where("dimension = 'all'").collect()
    return {r.outcome: tuple(r)[3:] for r in found}


def test_undetermined_effects_are_missing(spark):
    temps = spark.createDataFrame([("FL", 1, 20.0, 1), ("FL", 2, 22.0, 1), ("NY", 1, 1.0, 1), ("NY", 2, 9.0, 1), ("HI", 1, None, 0)], TEMPERATURES)
    one_state = fact_rows(spark, [("FL", 1, 3), ("FL", 2, 5), ("FL", 2, -1), ("FL", None, 2), ("HI", 1, 2)])
    assert overall(one_state, temps) == {"arrivals": (2, None, None), "stay": (2, None, None)}
    # Four monthly numbers fit two states, two months and the temperature exactly.
    two_states = fact_rows(spark, [("FL", 1, 3), ("FL", 2, 5), ("NY", 1, 3), ("NY", 2, 11)])
    n, effect, error = overall(two_states, temps)["stay"]
    assert (n, error) == (4, None) and effect == pytest.approx(1.0)
    unmatched = fact_rows(spark, [("HI", 1, 2), ("ZZ", 4, None)])
    assert overall(unmatched, temps) == {"arrivals": (0, None, None), "stay": (0, None, None)}
    assert temperature_effect.temperature_effect(fact_rows(spark, []), temps).count() == 0
