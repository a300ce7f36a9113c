"""Corpus jobs: each applies one operator, with production settings, to a whole table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    bpe,
    filter_audit,
    fingerprints,
    line_dedup,
    near_duplicates,
    packing,
    passages,
    quality,
    secrets,
    source_audit,
    toxicity,
    url_rules,
)
from cadenza.llm.sources import corpus_table


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of learning."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every web page by its URL."""
    return url_rules.judge_urls(corpus_table(spark, root, "pages"))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences; ids are given by their checksum."""
    pieces = packing.pack_documents(corpus_table(spark, root, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and compare it with its edited text and its successor."""
    compared = fingerprints.compare_with_edits(corpus_table(spark, root, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def scan_documents_for_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and all spans."""
    found = corpus_table(spark, root, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    known = F.filter(F.split("spans", ","), lambda s: (s != "") & ~s.startswith("entropy:"))

    def count(kind: str):
        return F.size(F.filter("known", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")

    return found.withColumn("known", known).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(F.array_join("known", ","), 256).alias("base_sha256"), "spans"
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and their decoded text, both given by their digests."""
    docs = corpus_table(spark, root, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), word_tokenizer()).alias("found")).select("doc_id", "found.*")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    judged = quality.judge_quality(corpus_table(spark, root, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.similar_groups(corpus_table(spark, root, "documents"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.repeated_passages(corpus_table(spark, root, "documents"))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, "n_removed_lines")


def audit_corpus_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    return filter_audit.audit_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def compare_corpus_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the vocabularies of the corpus's sources differ."""
    return source_audit.compare_sources(corpus_table(spark, root, "documents"))
