"""The corpus operators applied to whole tables with production parameters.

Each function takes ``(spark, data_dir)`` and returns its operator's full
result, with long texts and id lists reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm import bpe, centroids, decontaminate, filteraudit, language, licenses, mixing, quality, secrets, simhash, substrings, tokencounts, topk


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-match sub-word tokens of every document."""
    return tokencounts.count_tokens(_table(spark, data_dir, "documents"))


def repeated_substrings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word sequences that occur more than once."""
    return (substrings.remove_repeats(_table(spark, data_dir, "documents"), window=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and the shares held."""
    return decontaminate.find_contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and the label that it predicts."""
    scored = quality.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", quality.is_held_out(F.col("doc_id")))
    profiles = language.learn_profiles(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices each document holds."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials; its id counts as the repository and its source as the owner."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE))
    counts = [F.size(secrets.of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(secrets.render_spans(base), 256).alias("base_sha256"), secrets.render_spans(F.col("spans")).alias("spans"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), every=20, k=20, factor=64.0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target in words and the words that the mix takes of it, copies counted."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(1, 2, 3), most=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five corpus filters remove from each source, in every order."""
    return filteraudit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector after ten rounds of k-means with eight centroids."""
    return centroids.cluster(_table(spark, data_dir, "embeddings"), size=64, factor=1024, k=8, rounds=10, seed=3)
