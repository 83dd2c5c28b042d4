"""Clean a corpus and encode it for training: quality, near-duplicates, benchmark leaks, secrets, pieces.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that stay, with
the columns of ``documents``; the last one returns their piece ids. ``run`` applies them
in order and stores what each stage kept, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.decontamination import drop_leaking_documents
from contractflow.llm.quality_ledger import keep_good_documents
from contractflow.llm.secrets import redact_secrets
from contractflow.llm.segmentation import default_model, encode_documents
from contractflow.llm.simhash import drop_near_duplicates
from contractflow.session import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts and bring the text lengths up to date."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("piece encoding", pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
