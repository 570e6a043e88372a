"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once. The hash's upper bits choose one of 128 bins, and each
bin keeps its smallest hash. An empty bin tries the others in a random order, the same for all
documents, and takes the value of the first filled one, so equal sets fill it alike. The low eight
bits of each bin make up the fingerprint.
"""

from __future__ import annotations

import random
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivals_mart.llm.text import words_of

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 8
SHINGLE = 5


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """`df` with the fingerprint of column `text` as a hexadecimal string in column `name`.

    A text with fewer words than a shingle is one shingle; null, empty and blank texts are alike. The steps
    stand in projections of their own, so that each is computed once per row.
    """
    w, h, b = (f"_{name}_{step}" for step in ("words", "hashes", "bins"))
    several = ", ".join(f"get({w}, i + {n})" for n in range(SHINGLE))
    hashes = f"transform(sequence(0, greatest(size({w}) - {SHINGLE}, 0)), i -> xxhash64({several}))"
    # Each bin also gets the largest value that belongs there, which stands for an empty bin. Sorted values
    # then lie bin by bin, the smallest first, and no bin is missing.
    shift = 64 - BIN_BITS
    largest = (1 << shift) - 1
    ends = F.array(*(F.lit((n << shift) + largest) for n in range(-BINS // 2, BINS // 2)))
    first = f"filter({h}, (x, i) -> i = 0 or shiftright(x, {shift}) != shiftright(get({h}, i - 1), {shift}))"
    # An empty bin tries the others in an order of its own until one is filled.
    tries = ", ".join(f"get({b}, i ^ {other})" for other in random.Random(0).sample(range(1, BINS), BINS - 1))
    digits = f"lpad(hex(coalesce(x, {tries}, 0) & {(1 << LOW_BITS) - 1}), {LOW_BITS // 4}, '0')"
    kept = df.columns
    return (
        df.withColumn(w, words_of(F.col(text)))
        .select(*kept, F.sort_array(F.concat(ends, F.expr(hashes))).alias(h))
        .select(*kept, F.expr(f"transform({first}, x -> nullif(x, x | {largest}))").alias(b))
        .select(*kept, F.expr(f"lower(array_join(transform({b}, (x, i) -> {digits}), ''))").alias(name))
    )


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprints' texts have in common, 0 to 1.

    Low bits of different hashes agree by chance once in 256 bins; the estimate corrects for that.
    """
    bins = F.lit("." * (LOW_BITS // 4))
    equal = F.zip_with(F.regexp_extract_all(a, bins, F.lit(0)), F.regexp_extract_all(b, bins, F.lit(0)), lambda x, y: x == y)
    chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), (F.size(F.filter(equal, lambda same: same)) / BINS - chance) / (1 - chance))


def with_next(df: DataFrame, order: str, *columns: str) -> DataFrame:
    """`df` with `next_<column>` of the next row in ascending `order` (a number); the last row's next is the first.

    Rows are dealt to ranges of `order`, and each range also gets the first row of the range after it.
    Rows without a value in `order` come first. Rows with equal values are in the order of a hash of `columns`.
    """
    mark = f"_{uuid.uuid4().hex[:8]}_"
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 63)))
    # At most one bound for each shuffle partition comes to the driver.
    shares = [n / parts for n in range(1, parts)] or [0.5]
    bounds = sorted(set(df.select(F.percentile_approx(order, shares, 10_000)).first()[0] or []))
    values = F.array(*(F.lit(int(b)).cast("bigint") for b in bounds)) if bounds else F.expr("cast(array() as array<bigint>)")
    part = F.size(F.filter(values, lambda b: b <= place))
    firsts = df.select(part.alias(f"{mark}part"), place.alias("place")).groupBy(f"{mark}part").agg(F.min("place").alias(f"{mark}first"))
    by_part = Window.orderBy(f"{mark}part")
    last = F.max(f"{mark}part").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.coalesce(F.lag(f"{mark}part").over(by_part), last)
    firsts = firsts.select(f"{mark}first", before.alias(f"{mark}before"))
    own = F.struct(part.alias("part"), F.lit(False).alias("extra"))
    extra = F.struct(F.col(f"{mark}before").alias("part"), F.lit(True).alias("extra"))
    homes = F.when(F.col(f"{mark}first").isNull(), F.array(own)).otherwise(F.array(own, extra))
    # One row for each range, so never more than shuffle partitions.
    dealt = df.join(F.broadcast(firsts), place == F.col(f"{mark}first"), "left").select(
        *df.columns, place.alias(f"{mark}place"), F.explode(homes).alias(f"{mark}home"), F.xxhash64(*columns).alias(f"{mark}tie")
    )
    dealt = dealt.select("*", F.col(f"{mark}home.part").alias(f"{mark}part"), F.col(f"{mark}home.extra").alias(f"{mark}extra"))
    following = Window.partitionBy(f"{mark}part").orderBy(f"{mark}extra", f"{mark}place", f"{mark}tie")
    nexts = [F.lead(c).over(following).alias(f"next_{c}") for c in columns]
    return dealt.select(*df.columns, f"{mark}extra", *nexts).where(~F.col(f"{mark}extra")).drop(f"{mark}extra")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited copies, to measure how far a fingerprint follows an edit.

    The edited copy of a text has its last quarter replaced by as many of the first characters of the next
    document's text, in ascending doc_id; the last document is followed by the first. Returns one row per
    row of `docs`: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (the fingerprint's likeness to the edited text's and to the next document's). A null
    text is an empty one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(texts, "text", "fingerprint"), "doc_id", "text", "fingerprint")
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
    rows = with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        "near_next",
    )
