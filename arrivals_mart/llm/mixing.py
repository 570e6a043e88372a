"""Mixing of sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (as
they are). Bisection finds the exponent, many cuts at a time. Each source is then drawn in passes over a random
permutation of its documents: whole passes first, then one up to the source's token budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.llm.text import free_name
from arrivals_mart.operators.joins import bounded_broadcast
from arrivals_mart.workspace import checkpoint_root

BLOCKS = 4096
#: Parts into which one pass over the sources cuts the exponent's interval.
CUTS = 16


#: A token seldom spells more than about so many bytes.
BYTES_PER_TOKEN = 5


def estimate_tokens(text: Column) -> Column:
    """About how many tokens a text has: one for each word, or more if its words are long.

    Counting bytes too gives texts without spaces, such as Chinese ones, their due.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]+")) + 1
    return F.greatest(words, F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)).cast("bigint")


def find_exponent(totals: DataFrame, target_entropy: float | None, most_repeats: float, passes: int = 5) -> float:
    """The smallest exponent whose weights repeat no source over `most_repeats` times as often as the
    largest one, and whose entropy is at most `target_entropy` (a share of the entropy of equal weights).

    `totals` has one row per source, with its tokens `n`.
    """
    known = totals.where("n > 0").agg(F.count("*"), F.max("n"), F.min("n")).first()
    if known[0] < 2 or known[1] == known[2]:
        return 1.0
    size = F.col("n") / F.lit(float(known[1]))

    def entropies(exponents: list[float]) -> list[float]:
        """The entropy of the weights at each exponent, all in one pass over the sources."""
        sums = []
        for exponent in exponents:
            weight = F.pow(size, F.lit(exponent))
            sums += [F.sum(weight), F.sum(weight * F.log(weight))]
        found = totals.where("n > 0").agg(*sums).first()
        return [(math.log(t) - logs / t) / math.log(known[0]) for t, logs in zip(found[::2], found[1::2], strict=True)]

    # The least exponent that keeps the smallest source within the limit.
    low = max(0.0, 1 - math.log(most_repeats) / math.log(known[1] / known[2]))
    if target_entropy is None:
        return low
    high = 1.0
    # Entropy falls as the exponent grows. Each pass cuts the interval into 16.
    for _ in range(passes):
        tried = [low + (high - low) * i / CUTS for i in range(CUTS + 1)]
        suits = [i for i, entropy in enumerate(entropies(tried)) if entropy <= target_entropy]
        if not suits:
            return high
        if suits[0] == 0:
            return low
        low, high = tried[suits[0] - 1], tried[suits[0]]
    return high


def mix_sources(
    docs: DataFrame, target_entropy: float | None = 0.95, most_repeats: float = 2.0, seed: int = 0
) -> DataFrame:
    """Draw documents so that sources have tempered weights, each document at least once.

    The largest source is drawn once; the others are drawn as often as their weight asks, up to
    `most_repeats` times. Returns the columns of `docs` with one row per drawn copy, and `pass` (0 for the
    first copy) and `place`: sorted by `place` (0 to 1), any stretch of rows holds the sources near
    their target weights. These two get underscores in front if `docs` has such columns. A null
    source is a source of its own, a null text is an empty one. Repeated rows are drawn alike.
    """
    checkpoint_root(docs.sparkSession)
    turn_name, place_name = free_name(docs, "pass"), free_name(docs, "place")
    own = {name: free_name(docs, name) for name in ("_source", "_passes", "_whole", "_stop")}
    # The permutation: documents in the order of a keyed hash, cut into blocks of about equal size.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    block = F.shiftright(order, 52) + BLOCKS // 2
    sizes = docs.select("source", order.alias("order"), block.alias("block"), estimate_tokens(F.col("text")).alias("n"))
    blocks = sizes.groupBy("source", "block").agg(F.sum("n").alias("n")).checkpoint()
    totals = blocks.groupBy("source").agg(F.sum("n").alias("n"))
    exponent = find_exponent(totals, target_entropy, most_repeats)

    largest = totals.agg(F.max("n")).first()[0] or 1
    passes = F.pow(F.col("n") / float(largest), F.lit(exponent - 1))
    quotas = totals.select(
        F.col("source").alias("_source"),
        passes.alias("_passes"),
        F.floor(passes + 1e-9).alias("_whole"),
        ((passes - F.floor(passes + 1e-9)) * F.col("n")).alias("_rest"),
    )
    # The block in which a source's last pass ends, then the last document that fits into it.
    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    ends = blocks.withColumn("upto", F.sum("n").over(running)).join(quotas, F.col("source").eqNullSafe(F.col("_source")))
    ends = ends.where("upto > _rest and upto - n <= _rest").select(
        "_source", F.col("block").alias("_block"), (F.col("_rest") - F.col("upto") + F.col("n")).alias("_room")
    )
    inside = sizes.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    within = Window.partitionBy("_source", "_block").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    last = inside.withColumn("upto", F.sum("n").over(within)).where("upto <= _room").groupBy("_source").agg(F.max("order").alias("_last"))
    ends = ends.join(last.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left")
    # Nothing of the block fits: stop before it. Before the first block there is nothing.
    before_block = F.when(F.col("_block") > 0, (F.col("_block") - BLOCKS // 2).cast("bigint") * (1 << 52) - 1)
    stops = ends.select(F.col("_source").alias("_ends"), F.coalesce("_last", before_block).alias("_stop"))
    plan = quotas.join(stops, F.col("_source").eqNullSafe(F.col("_ends")), "left").select(
        *(F.col(name).alias(own[name]) for name in own)
    ).checkpoint()
    # One row for each source. With few sources it goes to every task, and texts need no shuffle.
    plan = bounded_broadcast(plan)

    copies = F.col(own["_whole"]) + F.when(order <= F.col(own["_stop"]), 1).otherwise(0)
    position = (order / float(1 << 64) + 0.5 + F.col(turn_name)) / F.col(own["_passes"])
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col(own["_source"])))
        .select(*docs.columns, own["_passes"], F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias(turn_name))
        .select(*docs.columns, turn_name, F.least(position, F.lit(1.0)).alias(place_name))
    )
