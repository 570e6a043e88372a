"""Stages of the corpus pipeline: functions of (spark, docs, folder of the tables).

All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_mart.llm import mixing, packing, simhash, surrogates, toxicity
from arrivals_mart.llm.jobs import read_table
from arrivals_mart.llm.text import free_name
from arrivals_mart.llm.token_ids import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not predicted toxic. Those without a doc_id are judged like others."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id, then by a hash of the text.

    Documents are told apart by doc_id and text together. So different texts that share a doc_id are
    judged each on its own, and one without a doc_id stays only if its group has none with one.
    """
    own, kept = free_name(docs, "_own"), free_name(docs, "_kept")
    numbered = docs.withColumn(own, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    members = numbered.select("doc_id", own).distinct()
    groups = simhash.near_duplicates(numbered.select(F.col(own).alias("doc_id"), "text"), words_per_shingle=4, most_bits=4)
    groups = groups.select(F.col("doc_id").alias("_member"), "component_id").distinct()
    # Ids come before no id.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", own)
    first = members.join(groups, F.col(own) == F.col("_member")).groupBy("component_id").agg(F.min_by(own, order).alias(kept))
    # What is left under one number are repeated rows.
    return numbered.join(first.select(kept), F.col(own) == F.col(kept), "left_semi").dropDuplicates([own]).drop(own)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with surrogates for personal data and `n_chars` counted anew."""
    columns = docs.columns
    changed = surrogates.replace_personal_data(docs, key="corpus").select(*columns)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with those of smaller sources repeated up to twice."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents' token ids, packed into sequences of up to 2,048."""
    return packing.pack_documents(docs, tokenizer_file(), sequence_length=2048, end_id=1)
