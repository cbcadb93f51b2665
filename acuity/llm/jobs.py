"""Corpus jobs over the ``documents`` table, each taking ``(spark, data_dir)``.

They run the operators of this package with production settings over whole
tables and return one compact row per document or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm import (
    collocations, fingerprints, language_model, mixing, near_dedup, packing, quality_model, quality_rules, secret_scan,
    substring_dedup, token_counts, toxicity,
)
from acuity.llm.workers import ship_package
from acuity.sources.tables import table_path


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def hold_out(parts: int, part: int) -> Column:
    """Documents whose id, written as text, has a CRC-32 in one of ``parts`` residue classes."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next one."""
    return fingerprints.fingerprint_documents(documents(spark, data_dir))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose how many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage of 35 words or more that occurs again; count and hash what is left."""
    cut = substring_dedup.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85 percent alike."""
    return near_dedup.near_duplicates(documents(spark, data_dir), size=3, percent=85)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from three quarters of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.score_toxicity(documents(spark, data_dir), labels, hold_out(4, 2))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over 1024."""
    return token_counts.count_document_tokens(
        documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from two thirds of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_model.score_quality(documents(spark, data_dir), labels, hold_out(3, 1))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply length, repetition and language-likeness rules to every document."""
    return quality_rules.judge_documents(documents(spark, data_dir))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    return language_model.score_texts(documents(spark, data_dir), hold_out(7, 2))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document; the first three kinds are counted and hashed."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.RULES]

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def counted(number: int) -> Column:
        # A second parameter of the lambda would receive the span's place in the list.
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")

    found = secret_scan.find_secrets(docs)
    counts = [counted(n).alias(f"n_{kind}") for n, kind in enumerate(kinds[:3])]
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language among those that occur 100 times."""
    return collocations.collocations(documents(spark, data_dir))
