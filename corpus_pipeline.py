"""Turns the raw ``documents`` table into tokens for language-model training.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns them with the same columns; the last returns
token ids.  Stages are written to shared storage one by one, so a lost executor
never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm import bpe, decontaminate, quality, secrets, simhash
from mallpulse.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), least=0.3)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(row_key, doc): each row of ``docs`` under a unique key, written once so that it stays the same: ids may be missing or repeated."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), "keyed")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """From each near-duplicate group, one row with the smallest id, or any one where no row has an id."""
    keyed = keyed_rows(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row_key")
    groups = simhash.near_duplicates(keyed.select(order.alias("doc_id"), "doc.text"), shingle=4, distance=4)
    copies = groups.where("doc_id.row_key <> component_id.row_key").select("doc_id.row_key")
    return keyed.join(copies, "row_key", "left_anti").select("doc.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    keyed = keyed_rows(docs)
    found = decontaminate.find_contaminated(keyed.select(F.col("row_key").alias("doc_id"), "doc.text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live credentials masked and ``n_chars`` brought up to date."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, ids, intact): every document as byte-level BPE token ids, and whether they decode to its text."""
    decoded = bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"))
    return decoded.select("doc_id", "lang", "source", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret scans", mask_secrets),
    ("byte-level BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
