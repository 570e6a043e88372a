"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from labelled texts: words, and word beginnings of four to six letters,
that toxic texts hold far more often than clean ones. So it covers each language that the labels
cover, and inflected forms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_mart.workspace import checkpoint_root

FEATURES = (
    "lexicon density",
    "lexicon hits (log)",
    "lexicon hits near second person",
    "second person density",
    "words in capitals",
    "exclamation and question marks",
    "other punctuation",
    "obfuscated words",
    "words (log)",
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself tu toi te ton ta tes vous votre vos du dich dir dein deine euch euer tú ti usted ustedes vosotros".split()
)
NEAR_WORDS = 5
# The training sample is bounded, so a few partitions hold it however many the documents have.
TRAINING_PARTITIONS = 8
THRESHOLD = 0.3
# Digits and signs that stand for letters in obfuscated words.
_DISGUISED = str.maketrans("013457@$", "oieastas")
_HIT, _PERSON, _CAPITALS, _OBFUSCATED = 1, 2, 4, 8


def _terms(text: Column) -> Column:
    """The distinct words of a text and their beginnings of four to six letters."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}{3,})"), 1))

    def starts(size: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > size), lambda w: F.substring(w, 1, size))

    return F.array_distinct(F.concat(words, *map(starts, (4, 5, 6))))


def learn_lexicon(texts: DataFrame, size: int = 5000) -> list[str]:
    """Terms over 25 times as common in toxic texts (`toxic` = 1) as in clean ones.

    A term must be too unevenly spread for chance (likelihood ratio over 24); the `size` most
    uneven terms are taken.
    """
    totals = texts.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = int(totals[0] or 0), totals[1] - int(totals[0] or 0)
    if not bad or not good:
        return []
    counts = texts.select("toxic", F.explode(_terms(F.col("text"))).alias("term")).groupBy("term")
    counts = counts.agg(F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    both = F.col("a") + F.col("b")

    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (both * share))).otherwise(0.0)

    ratio = 2 * (part(F.col("a"), bad / (bad + good)) + part(F.col("b"), good / (bad + good)))
    uneven = (F.col("a") / bad > 25 * (F.col("b") / good)) & (F.col("a") >= 3)
    found = counts.where(uneven).withColumn("ratio", ratio).where("ratio > 24")
    return [r.term for r in found.orderBy(F.desc("ratio"), "term").limit(size).collect()]


class _Marks(dict):
    """What kind of word each word met so far is."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, raw: str) -> int:
        if len(self) > 500_000:
            self.clear()
        word, mark = raw.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”’…"), 0
        plain = word.lower()
        if plain and not plain.isalpha():
            letters = sum(map(str.isalpha, plain))
            if 2 * letters > len(plain):
                mark |= _OBFUSCATED
                plain = "".join(filter(str.isalpha, plain.translate(_DISGUISED)))
        if plain in self.lexicon or any(plain[:n] in self.lexicon for n in (4, 5, 6) if len(plain) > n):
            mark |= _HIT
        if plain in SECOND_PERSON:
            mark |= _PERSON
        if len(word) > 1 and word.isupper():
            mark |= _CAPITALS
        self[raw] = mark
        return mark


def features(text: str | None, marks: _Marks) -> list[float]:
    """The values named in `FEATURES`; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    kinds = np.fromiter(map(marks.__getitem__, words), np.uint8, n)
    hits, persons = np.flatnonzero(kinds & _HIT), np.flatnonzero(kinds & _PERSON)
    near = 0
    if len(hits) and len(persons):
        around = np.searchsorted(persons, hits + NEAR_WORDS, "right") - np.searchsorted(persons, hits - NEAR_WORDS)
        near = int(np.count_nonzero(around))
    loud = text.count("!") + text.count("?")
    other = sum(map(text.count, "*#$%&|<>@"))
    return [
        len(hits) / n,
        math.log1p(len(hits)),
        near / n,
        len(persons) / n,
        np.count_nonzero(kinds & _CAPITALS) / n,
        loud / n,
        other / n,
        np.count_nonzero(kinds & _OBFUSCATED) / n,
        math.log(n),
    ]


def _with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """`docs` with the features of `text` as a vector."""
    terms = frozenset(lexicon)

    @F.pandas_udf("array<double>")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        marks = _Marks(terms)
        for texts in parts:
            yield pd.Series([features(t, marks) for t in texts])

    return docs.withColumn("features", array_to_vector(extract(F.col("text").cast("string"))))


def _margin() -> Column:
    return vector_to_array("rawPrediction")[1].alias("margin")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. Without trees, every text scores `constant`."""

    lexicon: list[str]
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """`docs` with its columns and `score`, from `text` alone."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.constant))
        margins = self.trees.transform(_with_features(docs, self.lexicon)).select(*docs.columns, _margin())
        return self.curve.transform(margins).drop("margin")


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = 12_000) -> ToxicityModel:
    """Learn from `docs` that `labels` (doc_id, toxic 0 or 1) covers.

    The model is fitted on a sample of about `training_rows` labelled documents, drawn by a hash of
    their ids; three quarters fit the trees and the rest calibrates them. Labels that are null, or
    whose document is missing, are ignored. If the labels hold only one class, every score is that
    class; without any labels every score is 0.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.select(F.col("doc_id").cast("bigint").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    known = known.dropna().where("toxic in (0, 1)")
    share = min(1.0, training_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1 << 20))
    sample = known.where(draw < int(share * (1 << 20)))
    # At most about training_rows small rows, so the broadcast stays under a megabyte.
    train = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic")
    train = train.repartition(TRAINING_PARTITIONS).checkpoint()
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    classes = {(r.calibrates, r.toxic) for r in train.select(calibrates.alias("calibrates"), "toxic").distinct().collect()}
    if len({toxic for _, toxic in classes}) < 2:
        return ToxicityModel([], constant=float(next((toxic for _, toxic in classes), 0)))
    if len(classes) < 4:  # too few rows to set some aside
        calibrates = F.lit(True)

    lexicon = learn_lexicon(train)
    rows = _with_features(train, lexicon).checkpoint()
    fits = rows if len(classes) < 4 else rows.where(~calibrates)
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1, minInstancesPerNode=5).fit(fits)
    margins = trees.transform(rows.where(calibrates)).select("toxic", _margin())
    curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, trees, curve)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text of `docs` after learning from `labels`.

    Returns one row per row of `docs`: doc_id, score (calibrated probability, 0 to 1) and predicted
    (1 if score is at least `threshold`). Null and empty texts are scored by their zero features.
    """
    scored = fit_toxicity(docs, labels).score(docs.select("doc_id", "text"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows and columns of `docs` whose score is below `threshold`."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scored = fit_toxicity(docs, labels).score(packed)
    return scored.where(F.col("score") < threshold).select("row.*")
