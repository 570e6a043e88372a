"""Decoding of raw arrival attributes and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as a day count from this date.
SAS_EPOCH = dt.date(1960, 1, 1)

# Visa class codes and their labels; any other code, and a missing one, gets the default label.
VISA_LABELS = {1.0: "Business", 2.0: "Pleasure"}
DEFAULT_VISA_LABEL = "Student"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Double to int, truncating; NULL for NULL, NaN or a value out of range."""
    return _col(c).try_cast("int")


def sas_date(c: str | Column) -> Column:
    """SAS day number (days since 1960-01-01) to a date; NULL for NULL or NaN."""
    return F.date_add(F.lit(SAS_EPOCH), to_int(c))


def stay_days(departure: str | Column, arrival: str | Column) -> Column:
    """Days from arrival to departure; NULL if either is missing, negative if out of order."""
    return F.datediff(_col(departure), _col(arrival))


def visa_label(c: str | Column, default: str = DEFAULT_VISA_LABEL) -> Column:
    """Visa class code to its label; unknown and missing codes get `default`."""
    expr = None
    for code, label in VISA_LABELS.items():
        cond = _col(c) == F.lit(code)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default))


def age_band(c: str | Column) -> Column:
    """Ten-year band: 0, 10, ... 110; -1 for negative ages, 120 from 120 up, NULL for NULL."""
    age = _col(c)
    return (
        F.when(age.isNull(), F.lit(None).cast("int"))
        .when(age < 0, F.lit(-1))
        .when(age >= 120, F.lit(120))
        .otherwise((F.floor(age / 10) * 10).cast("int"))
    )


def days_in_month(year: str | Column, month: str | Column) -> Column:
    """Days of a calendar month; NULL unless the month is 1-12 and the year is given."""
    y, m = _col(year), _col(month)
    valid = y.isNotNull() & m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def iso_weekday(c: str | Column) -> Column:
    """ISO day of week: 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(c)) + 1


def week_start(c: str | Column) -> Column:
    """The Monday that starts the ISO week holding a date."""
    return F.date_sub(_col(c), F.weekday(_col(c)))


def arrival_key(columns: list[str]) -> Column:
    """Key that depends only on the values of `columns`, never on order or partitioning.

    Each value is rendered with a type-stable text form and a marker that keeps NULL
    apart from every value, the empty string included, then hashed with SHA-256.
    """
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.when(value.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), value)))
    # Length-prefix each part so that no two different tuples render alike.
    framed = [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.sha2(F.concat_ws("|", *framed), 256)
