"""All stages in sequence, on stored documents with made-up copies, odd rows and clashing columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    copied = docs.filter("n_chars > 1500 AND lang = 'en'").orderBy("doc_id").limit(1)
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", "web", 0)], docs.schema)
    copies = copied.withColumn("doc_id", F.explode(F.sequence(F.lit(10**9 + 1), F.lit(10**9 + 30))))
    clashes = {c: F.lit(7) for c in ("n_words", "n_removed", "row", "size", "place", "score", "passages", "document")}
    table = docs.unionByName(copied).unionByName(copies).unionByName(odd).withColumns(clashes)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    docs, group = table, [r.doc_id for r in copied.unionByName(copies).select("doc_id").collect()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == table.columns, name
        assert docs.filter("n_words <> 7 OR n_removed <> 7").isEmpty()
        if name == "near-duplicate removal":
            assert docs.filter(F.col("doc_id").isin(group)).count() <= 1
            assert docs.count() > 0.7 * before.select("text").distinct().count()
        if name == "repeated passages":
            assert docs.count() == before.count()
            assert docs.filter("n_chars <> length(text)").isEmpty()


def test_run_packs_what_the_stages_keep(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("held"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.count() > 0
    assert sequences.filter("held <> end OR held > 2048").isEmpty()
