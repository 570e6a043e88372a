"""Column expressions shared by the builders and the queries.

All of them are built from `pyspark.sql.functions`, so they run inside the JVM
and take part in whole-stage code generation.
"""

from arrivals_mart.functions.columns import (
    SAS_EPOCH,
    age_band,
    arrival_key,
    days_in_month,
    iso_weekday,
    month_start,
    sas_date,
    stay_days,
    to_int,
    visa_label,
    week_start,
)
from arrivals_mart.functions.stats import guarded_correlation, guarded_slope, safe_ratio

__all__ = [
    "SAS_EPOCH",
    "age_band",
    "arrival_key",
    "days_in_month",
    "guarded_correlation",
    "guarded_slope",
    "iso_weekday",
    "month_start",
    "safe_ratio",
    "sas_date",
    "stay_days",
    "to_int",
    "visa_label",
    "week_start",
]
