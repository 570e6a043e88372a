"""How temperature itself moves arrivals and stays, apart from the season and each state's usual level.

Warm months are holiday months and warm states are popular all year, so a plain correlation mixes three
things. Here each state and each calendar month gets a level of its own, and the effect is what temperature
explains beyond them. All arrivals of a state and month share one temperature, so their number, sum and sum
of squares say all that least squares needs: the fact is read once and reduced to one row per state and month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivals_mart.plans.stays import completed_stay
from arrivals_mart.plans.temperature import with_temperature

EFFECT_SCHEMA = "dimension string, value string, outcome string, observations bigint, effect double, std_error double"
#: A temperature whose levels explain all but this share of its squares doesn't vary by itself.
NO_VARIATION = 1e-18


def least_squares_effect(cells: pd.DataFrame) -> tuple[int, float | None, float | None]:
    """Observations, effect of temperature and its standard error.

    `cells` has columns state, month, temperature, n, mean (of the outcome) and within (squared differences
    from that mean), one row per state and month.
    """
    cells = cells[(cells["n"] > 0) & cells["temperature"].notna()]
    observations = int(cells["n"].sum())
    if not observations:
        return 0, None, None
    weight = np.sqrt(cells["n"].to_numpy(float))[:, None]
    levels = pd.get_dummies(cells[["state", "month"]].astype(str), dtype=float).to_numpy() * weight
    centred = cells[["temperature", "mean"]].to_numpy(float)
    centred = (centred - np.average(centred, axis=0, weights=cells["n"])) * weight
    fitted, _, rank, _ = np.linalg.lstsq(levels, centred, rcond=None)
    temperature, outcome = (centred - levels @ fitted).T
    own = temperature @ temperature
    if own <= NO_VARIATION * (cells["n"] * cells["temperature"] ** 2).sum():
        return observations, None, None
    effect = temperature @ outcome / own
    free = observations - int(rank) - 1
    if free <= 0:
        return observations, float(effect), None
    unexplained = ((outcome - effect * temperature) ** 2).sum() + cells["within"].sum()
    return observations, float(effect), float(np.sqrt(unexplained / free / own))


def _effects(group: pd.DataFrame) -> pd.DataFrame:
    n = group["stays"].to_numpy(float)
    mean = group["days"] / np.maximum(n, 1)
    # Whole numbers up to the division: n x squares - sum x sum.
    within = [(int(k) * int(q) - int(d) ** 2) / max(int(k), 1) for k, q, d in zip(n, group["squares"], group["days"], strict=True)]
    place = group[["state", "month", "temperature"]]
    outcomes = {
        "arrivals": place.assign(n=1, mean=np.log(group["arrivals"].astype(float)), within=0.0),
        "stay": place.assign(n=group["stays"], mean=mean, within=within),
    }
    rows = [(group["dimension"].iloc[0], group["value"].iloc[0], name, *least_squares_effect(c)) for name, c in outcomes.items()]
    return pd.DataFrame(rows, columns=["dimension", "value", "outcome", "observations", "effect", "std_error"])


def temperature_effect(fact: DataFrame, monthly_temp: DataFrame) -> DataFrame:
    """Effect of a degree Celsius, over all arrivals, by gender and by visa category.

    Outcome 'arrivals' is the logarithm of a state's arrivals in a calendar month, years together; outcome
    'stay' is the length in days of each completed stay. `effect` is missing where temperature doesn't vary
    apart from the levels of states and months, `std_error` also where too few observations are left. States
    and months without a temperature take no part. Missing genders are a group. An empty fact has no groups.
    """
    stay = completed_stay().cast("bigint")
    counted = {"arrivals": F.count("*"), "stays": F.count(stay), "days": F.sum(stay), "squares": F.sum(stay * stay)}
    cells = fact.groupBy("state", F.col("arrival_month").alias("month"), "gender", "visa_categories").agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in counted.items()]
    )
    groups = [("all", F.lit(None).cast("string")), ("gender", F.col("gender")), ("visa", F.col("visa_categories"))]
    member = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in groups]))
    merged = (
        cells.select("state", "month", *counted, member)
        .groupBy("dimension", "value", "state", "month")
        .agg(*[F.sum(name).alias(name) for name in counted])
    )
    return with_temperature(merged, monthly_temp, "month").groupBy("dimension", "value").applyInPandas(_effects, EFFECT_SCHEMA)
