"""The whole corpus pipeline on a table that was appended twice and has clashing columns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_a_table_appended_twice_is_packed_once(spark, sf_small):
    base = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    spark.read.parquet(os.path.join(sf_small, "labels.parquet")).write.parquet(os.path.join(base, "labels.parquet"))
    own = {name: F.concat(F.lit(f"{name} of "), F.col("doc_id")) for name in
           ("score", "predicted", "lang_pred", "lang_shares", "familiar", "n_lines", "n_dropped", "component_id")}
    docs.union(docs).withColumns(own).write.parquet(os.path.join(base, "documents.parquet"))
    kept = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, base).checkpoint()
        assert kept.schema.names == before.schema.names, name
    wrong = F.lit(False)
    for name, value in own.items():
        wrong = wrong | ~F.col(name).eqNullSafe(value)
    assert kept.count() == kept.select("doc_id").distinct().count() > 20 and kept.where(wrong).isEmpty()
    packed = corpus_pipeline.run(spark, base)
    whole = packed.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("length != tokens").isEmpty()
    assert {r.doc_id for r in whole.collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
