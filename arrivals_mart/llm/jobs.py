"""Each text operator applied to the tables of a folder, as a function of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_mart.llm import best_fit, licenses, minhash, mixing, packing, quality, simhash, surrogates, token_files, toxicity, url_rules
from arrivals_mart.llm.token_ids import tokenizer_file
from arrivals_mart.workspace import job_folder

#: (host, path, verdict) of the site's URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables in folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; every fourth document, by a hash of its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, root, "labels").where(~held_out)
    scores = toxicity.score_toxicity(read_table(spark, root, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents over 4-word shingles and group those at 4 or fewer differing bits."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), words_per_shingle=4, most_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The license texts and notices that the documents hold, with coverage and place."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and return a digest of each document's ids."""
    path = job_folder(spark, "token_ids", uuid.uuid4().hex)
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 ids; one row per piece, with a digest of its ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file(), sequence_length=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents, cutting only those over 2,048 ids; one row per piece, with a digest of its ids."""
    docs = read_table(spark, root, "documents")
    pieces = best_fit.pack_whole_documents(docs, tokenizer_file(), sequence_length=2048, end_id=0)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URLs of all pages by `URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the quality of all documents by limits that adapt to language and source."""
    return quality.judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of all documents and of edited copies, with their likeness."""
    return minhash.fingerprint_edits(read_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Draw all documents with tempered source weights; one row per drawn copy."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def personal_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents"), key="documents")
