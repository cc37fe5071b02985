"""The jobs of this package over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (decontaminate, metric_tree, ngram_join, packing, pii, pseudo_likelihood,
                        quality, token_files, toxicity, url_rules, vector_codes, warc)
from canopy.session import fresh_path

#: Parts of the web to take or leave: (host, path, verdict).
URL_RULES = """VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
       ('com', '/fr/', 'allow'), ('com', '/de/', 'block')"""

#: What ``judged_urls`` returns, for DuckDB over the table pages.
JUDGED_URLS_SQL = rf"""
WITH urls AS (
    SELECT page_id, coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(h, p, v) AS ({URL_RULES})
SELECT page_id, host, path, arg_max(h || p, length(h || p)) AS rule,
       coalesce(arg_max(v, length(h || p)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON (host = h OR suffix(host, '.' || h)) AND starts_with(path, p)
GROUP BY ALL
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4,096 ids: one row for each piece."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token-id files and read back: place, size and checksum of each."""
    out = fresh_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), out)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a third of the labels is held out by a key hash."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit_on(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives, then read back in the order of their capture history.

    The table has no capture times; later page ids count as later captures.
    """
    pages, out = _table(spark, folder, "pages"), fresh_path(spark, "archives")
    warc.write_archives(pages, out, captured=F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return warc.read_captures(warc.capture_history(spark, out), out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, by integer inner product."""
    return metric_tree.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by surrogates, and how many were replaced."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_entities(docs, pii.session_key(spark), count="n_replaced")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: one row for each document and item."""
    docs = _table(spark, folder, "documents")
    matcher = decontaminate.fit(docs, _table(spark, folder, "benchmark"))
    found = docs.select("doc_id", F.explode(decontaminate.benchmark_matches(docs, matcher)).alias("m"))
    return found.select("doc_id", "m.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of 5-word shingles and its group at a similarity of 0.8."""
    return ngram_join.ngram_join(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text, its source and its source's language section."""
    docs = _table(spark, folder, "documents")
    weights = quality.fit_on(docs, _table(spark, folder, "labels"))
    scored = quality.quality_scores(docs, weights, F.col("source"), F.col("lang"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability when each word is predicted from both sides."""
    return pseudo_likelihood.score_texts(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with its error, that of its label, and the codebooks' checksum."""
    codes, books = vector_codes.vector_codes(_table(spark, folder, "embeddings"), keep=["label"])
    numbers = ",".join(str(v) for book in books for entry in book for v in entry)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the longest of the rules that fit, and its verdict."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES} AS rules(host, path, verdict)")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)
