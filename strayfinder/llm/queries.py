"""Predefined queries over a directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from strayfinder.llm.corpus import read_corpus_table
from strayfinder.llm.decontamination import mark_contamination
from strayfinder.llm.language_id import fit_language_id_model, identify_languages
from strayfinder.llm.language_model import fit_pitman_yor
from strayfinder.llm.line_dedup import remove_duplicate_blocks
from strayfinder.llm.near_dedup import cluster_near_duplicates
from strayfinder.llm.packing import pack_pieces
from strayfinder.llm.perplexity import score_documents
from strayfinder.llm.pseudonyms import pseudonymize
from strayfinder.llm.quality import select_target_documents, resample
from strayfinder.llm.substring_dedup import remove_repeated_substrings
from strayfinder.llm.tokenizing import tokenize_pieces

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.strayfinder.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "a public key, for trials only"


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return mark_contamination(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each text the blocks of lines that also appear in earlier documents."""
    return remove_duplicate_blocks(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _is_held_out(4))
    model = fit_language_id_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is unset, so anyone can undo these pseudonyms"
        )
        key = DEMO_PSEUDONYM_KEY
    return pseudonymize(_read_documents(spark, sf_dir), key.encode()).select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each text's overlap with 50-byte substrings of earlier texts, and hash the rest."""
    return remove_repeated_substrings(_read_documents(spark, sf_dir)).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag the sampled ones."""
    docs = _read_documents(spark, sf_dir)
    target = select_target_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    return resample(docs, target).select(
        "doc_id", "n_grams", "log_ratio", "sample_key", "selected"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each text's log probability, holding out a seventh of the documents from training."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _is_held_out(7))
    model = fit_pitman_yor(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    clusters = cluster_near_duplicates(_read_documents(spark, sf_dir))
    return clusters.select("doc_id", "class_id", "is_first")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token sequences."""
    return packing_plan(_read_documents(spark, sf_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_pieces(docs)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
