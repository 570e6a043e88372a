"""Arrivals filed twice under different record numbers, with a small error in one of them.

Two such records agree in every compared field but one, where a value is missing on one side or a number is
off by one. Each record has a key for every field, made of its other fields. Only records with a key in common
ever meet, however many share a flight. The keys themselves aren't shuffled: records that differ in one field
agree in all fields of one half, so they come together by each half in turn, and most keys are found to be of
one record only where they are made.

Members of a party look alike too. How many such pairs are chance is judged from pairs that no small error
explains: numbers off by two show how many are off by one without an error, and pairs with both values
present show how many would lack one, given how often the field is missing. The rest are refiled arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.workspace import staged

#: Fields whose errors are off by one.
NUMBERS = ("arrdate", "depdate", "biryear")
#: The compared fields: of the flight, and of the traveller. Few records agree in all fields of either half.
HALVES = (
    ("arrdate", "i94port", "airline", "fltno", "visatype"),
    ("depdate", "biryear", "i94cit", "i94res", "i94addr", "gender"),
)
FIELDS = (*HALVES[0], *HALVES[1])
#: What records that differ in one field have in common.
KEY = ["agreed", "field", "key"]
#: Kinds of difference: a value missing on one side, or numbers one or two apart.
MISSING, NEAR, APART = "missing", "near", "apart"


def _hash(fields: tuple[str, ...] | list[str], *first: Column) -> Column:
    """A hash of `fields` that keeps a missing value in one field apart from one in the next."""
    return F.xxhash64(*first, *[F.when(F.col(f).isNull(), F.lit(0)).otherwise(F.xxhash64(f)) for f in fields])


def _alike(rows: DataFrame, agreeing: tuple[str, ...], sought: tuple[str, ...]) -> DataFrame:
    """For each field of `sought`, the records that agree with another in every field but perhaps this one."""

    def entry(field: str) -> Column:
        number = F.col(field) if field in NUMBERS else F.lit(None)
        return F.struct(
            F.lit(field).alias("field"),
            _hash([other for other in sought if other != field], F.lit(field)).alias("key"),
            F.col(field).isNotNull().alias("present"),
            number.cast("double").alias("number"),
        )

    met = rows.select("cicid", _hash(agreeing).alias("agreed"), *sought).repartition("agreed")
    entries = met.select("cicid", "agreed", F.inline(F.array(*map(entry, sought))))
    return entries.withColumn("_n", F.count("*").over(Window.partitionBy(*KEY))).where("_n > 1").drop("_n")


def _chance(pairs: DataFrame, present: DataFrame, rows: DataFrame) -> dict[tuple[str, str], float]:
    """For each field and kind of difference, the chance that such a pair is one arrival.

    The driver gets a few numbers per field.
    """
    seen = {(r.field, r.kind): r.n for r in pairs.groupBy("field", "kind").agg(F.count("*").alias("n")).collect()}
    groups = present.groupBy(*KEY).agg(F.count("*").alias("n"))
    alike = groups.where("n > 1").groupBy("field").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("n"))
    present_pairs = {r.field: r.n for r in alike.collect()}
    lacking = rows.agg(*[F.avg(F.col(f).isNull().cast("double")).alias(f) for f in FIELDS]).first()
    chance = {}
    for (field, kind), n in seen.items():
        if kind == NEAR:
            by_accident = seen.get((field, APART), 0)
        elif kind == MISSING:
            by_accident = present_pairs.get(field, 0.0) * 2 * lacking[field] / (1 - lacking[field])
        else:
            continue
        # Half a pair of doubt keeps a single find from being certain.
        chance[field, kind] = max(0.0, 1 - (by_accident + 0.5) / (n + 1))
    return chance


def link_refiled_arrivals(records: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Pairs of records that are probably one arrival: record_a < record_b and their probability.

    `records` has one row per record number (`cicid`). Records that agree in every compared field are not
    paired: an exact comparison finds them, and they may as well be two members of a party. NaN counts as
    missing. Differences in two or more fields are no small error. Equal input gives equal pairs.
    """
    values = [F.when(~F.isnan(f), F.col(f)).alias(f) if f in NUMBERS else F.col(f) for f in FIELDS]
    rows = staged(records.select("cicid", *values))
    flight, traveller = HALVES
    alike = staged(_alike(rows, flight, traveller).unionByName(_alike(rows, traveller, flight)))
    present = alike.where("present")
    posts = present.select(*KEY, "number", F.col("cicid").alias("posted_by"))
    absent = alike.where("NOT present").select(*KEY, F.col("cicid").alias("sought_by"), F.lit(MISSING).alias("kind"))
    steps = F.array(*[F.struct((F.col("number") + step).alias("number"), F.lit(kind).alias("kind")) for kind, step in ((NEAR, 1), (APART, 2))])
    looks = present.where("number IS NOT NULL").select(*KEY, F.col("cicid").alias("sought_by"), F.inline(steps))
    found = ["posted_by", "sought_by", "field", "kind"]
    pairs = staged(posts.join(absent, KEY).select(*found).unionByName(posts.join(looks, [*KEY, "number"]).select(*found)))
    chance = _chance(pairs, present, rows)
    probability = F.lit(0.0)
    for (field, kind), p in chance.items():
        probability = F.when((F.col("field") == field) & (F.col("kind") == kind), F.lit(p)).otherwise(probability)
    return pairs.select(
        F.least("posted_by", "sought_by").alias("record_a"),
        F.greatest("posted_by", "sought_by").alias("record_b"),
        probability.alias("probability"),
    ).where(F.col("probability") >= least_chance)
