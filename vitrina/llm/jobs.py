"""Runnable jobs over a folder of text tables (``documents``, ``labels``, ``pages``, ``benchmark``).

Each takes a session and the folder's path and returns one row per document or page unless
it says otherwise. Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.exact_dedup import mark_duplicates
from vitrina.llm.html_extraction import extract_main_text
from vitrina.llm.language_id import fit_languages, identify_language
from vitrina.llm.lexical_search import rank_documents
from vitrina.llm.merkle_manifest import digest_of, fold, prove_rows
from vitrina.llm.packing import pack_sequences, tokenized_pieces
from vitrina.llm.piece_codec import decode_pieces, encode_pieces
from vitrina.llm.quality_classifier import fit_quality, held_out, quality_score
from vitrina.llm.quality_rules import judge_quality
from vitrina.llm.secret_scan import find_secrets, spans_text
from vitrina.llm.sharding import assign_shards
from vitrina.llm.simhash import near_duplicate_groups
from vitrina.llm.token_counts import count_tokens
from vitrina.session import cut_lineage

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of every document's SentencePiece ids, and the hash of the text they decode to."""
    model = _vocabulary(PIECE_MODEL)
    ids = _table(spark, folder, "documents").select("doc_id", encode_pieces(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(decode_pieces(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard once another one is appended."""
    dealt = assign_shards(_table(spark, folder, "documents"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document over three-word shingles, and its group at two bits or fewer."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), words_per_shingle=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with its exact text stays."""
    return mark_duplicates(_table(spark, folder, "documents"), ["doc_id"])


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: how many of each kind, and where."""
    found = find_secrets(_table(spark, folder, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model trained on labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    score = quality_score(F.col("text"), fit_quality(docs, _table(spark, folder, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    return _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens(text, _vocabulary(PIECE_MODEL)).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document lies in training sequences; one row per piece."""
    return pack_documents(_table(spark, folder, "documents"), capacity)


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """``docs`` tokenized and packed: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` of every piece. A null ``doc_id`` stays null."""
    pieces = tokenized_pieces(docs, _vocabulary(BYTE_RANKS), capacity)
    # Written once, without the ids, so that the texts are tokenized a single time.
    pieces = cut_lineage(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack_sequences(pieces, ["doc_id", "start", "ids_crc32"], capacity)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model trained on the labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    found = identify_language(F.col("text"), fit_languages(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def ranked_documents(spark: SparkSession, folder: str, top: int = 50) -> DataFrame:
    """The documents that share the most telling terms with each item of ``benchmark``."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top)


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the Merkle manifest, and whether its proof holds after tampering.

    Half of the documents, chosen by their id, lose their line breaks before they are checked.
    """
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = _table(spark, folder, "documents").select(*values, digest_of(*[F.col(v) for v in values[:-1]], text).alias("checked_leaf"))
    proven = prove_rows(docs, values, "source", "doc_id", carry=["doc_id", "checked_leaf"])
    siblings = F.sha2(F.array_join("proof.others", "").cast("binary"), 256)
    return proven.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"),
                         fold(F.col("checked_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
