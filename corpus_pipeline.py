"""Prepares a document corpus for training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, personal data is replaced, sources
are mixed to tempered weights, and the result is packed into training sequences. Each stage's result is
written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrivals_mart.llm import stages
from arrivals_mart.workspace import job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("personal_data", stages.replace_personal_data),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` in `sf_dir` and return the packed pieces."""
    folder = job_folder(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
