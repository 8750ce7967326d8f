"""A training corpus from raw documents: stages that each read all that the one before kept.

Low-quality documents go first, so that later stages need not look at them. Then exact and
near copies go, secrets are masked, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.exact_dedup import drop_duplicates
from vitrina.llm.jobs import pack_documents
from vitrina.llm.quality_classifier import fit_quality, quality_score
from vitrina.llm.secret_scan import mask_secrets
from vitrina.llm.simhash import one_per_group
from vitrina.session import cut_lineage


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's ``labels``, accepts."""
    weights = fit_quality(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), weights) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that SimHash links: the one with the smallest id."""
    return one_per_group(docs, words_per_shingle=3, max_distance=2)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    clean = mask_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in clean.columns else clean


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_found_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
