"""Quality rules whose limits adapt to each language and source.

Each rule is a ratio that runs high in damaged texts. Its limit is a fence above the usual values
of the document's own language and source, read from quantile sketches. Sketches merge, so a group
too small for limits of its own takes those of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.text import WHITE_SPACE, words_of
from arrivals_mart.workspace import checkpoint_root

#: Per rule: the ratio, the quantile that shows how high usual texts go, and the least room above it.
#: Symbols run high in whole batches of damaged texts, so their quantile is one that few groups' damage reaches.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols_per_word": ("n_symbols / n_words", 0.75, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.9, 0.15),
    "repeated_lines": ("n_dup_lines / n_lines", 0.9, 0.35),
}
#: Limits also lie this many times the distance from the median to that quantile above it.
SPREADS = 5.0


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """`kept` columns and counts over each whole `text` (null: empty).

    n_words; word_chars, the code points in words; n_symbols, characters of `#*$%&|<>`; n_lines,
    lines with a word; n_dup_lines, those equal to an earlier one; n_repeat_words, words in three-word windows
    that occur at least twice in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = docs.select(
        *kept,
        words_of(F.col("text").cast("string")).alias("_words"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"),
    )
    counted = counted.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(
            "if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),"
            " i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as at)))"
        ).alias("_windows"),
    )
    counted = counted.withColumn("_windows", F.sort_array("_windows"))
    again = (
        "filter(_windows, (w, i) -> (i > 0 and get(_windows, i - 1).h = w.h)"
        " or (i < size(_windows) - 1 and get(_windows, i + 1).h = w.h))"
    )
    counted = counted.withColumn("_at", F.sort_array(F.transform(F.expr(again), lambda w: w["at"])))
    # A window adds three words, or as many as lie past the start of the one before.
    covered = "aggregate(transform(_at, (p, i) -> if(i = 0, 3, least(3, p - get(_at, i - 1)))), 0L, (a, n) -> a + n)"
    return counted.withColumn("n_repeat_words", F.expr(covered)).drop("_words", "_lines", "_windows", "_at")


def _ratio(rule: str) -> Column:
    return F.expr(f"cast(coalesce(try_divide({RULES[rule][0].replace(' / ', ', ')}), 0) as double)")


def adaptive_limits(rows: DataFrame, least_rows: int = 200) -> DataFrame:
    """The limit of each rule for every (lang, source) of `rows`, which hold the text statistics."""
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_ratio(r)).alias(r) for r in RULES)
    )
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(r).alias(f"{r}_lang") for r in RULES))
    merged = merged.withColumnRenamed("lang", "_lang")
    both = sketches.join(merged, sketches.lang.eqNullSafe(merged._lang))

    def limit(rule: str) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(rule)).otherwise(F.col(f"{rule}_lang"))
        _, upper, room = RULES[rule]
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, upper))
        return high + SPREADS * (high - middle) + room

    return both.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(limit(r).alias(f"max_{r}") for r in RULES))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Counts and a verdict for each document.

    base_failed: fewer than `least_words` words, or over `most_repeated` of the words in repeated
    windows. kept: not base_failed, and every rule's ratio within the limit of the document's language and
    source. Limits come from documents that did not fail. Returns one row per row of `docs`: doc_id,
    the counts of `text_statistics`, base_failed, kept and the limits (null if no document of the
    group passed). A null lang or source is a group of its own. Other columns are ignored.
    """
    counted = text_statistics(docs, "doc_id", "lang", "source")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    # Counts are small next to texts, and are read twice: for the limits and for the verdicts.
    checkpoint_root(docs.sparkSession)
    counted = counted.withColumn("base_failed", failed).checkpoint()
    limits = adaptive_limits(counted.where(~F.col("base_failed")))
    joined = counted.join(
        limits, counted.lang.eqNullSafe(limits._lang) & counted.source.eqNullSafe(limits._source), "left"
    )
    within = ~F.col("base_failed")
    for rule in RULES:
        within &= F.coalesce(_ratio(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return joined.withColumn("kept", within).drop("lang", "source", "_lang", "_source")
