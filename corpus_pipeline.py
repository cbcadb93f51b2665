"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm import mixing, near_dedup, packing, quality_model, substring_dedup
from acuity.llm.jobs import documents, tokenizer_file
from acuity.llm.workers import ship_package
from acuity.session import shared_path
from acuity.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    ship_package(spark)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_model.keep_good(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    ship_package(spark)
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that still occur more than once."""
    ship_package(spark)
    cut = substring_dedup.remove_repeats(docs)
    # Only the input's columns go on. They come first; the counts behind them may share a name with one.
    places = [f"c{i}" for i in range(len(cut.columns))]
    cut = cut.toDF(*places).select(*places[: len(docs.columns)]).toDF(*docs.columns)
    lengths = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns(lengths)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the weighted mix of sources; documents of small, heavy sources come twice."""
    return mixing.draw_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the placed pieces."""
    folder = shared_path(spark, "pipeline", unique=True)
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
