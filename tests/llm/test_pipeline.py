"""The corpus pipeline, stage by stage, on the small documents table and on odd rows."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from shopsight.llm.queries import table


def test_stages_take_effect_and_keep_columns(spark, sf001, scratch):
    docs = start = table(spark, sf001, "documents")
    sizes = [docs.count()]
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if i < len(STAGES) - 1:
            assert docs.dtypes == start.dtypes
            assert docs.select("doc_id").distinct().count() == docs.count() < sizes[-1]
            sizes.append(docs.count())
    assert docs.select("doc_id").distinct().count() == sizes[-1]
    assert sizes[1] > 0.8 * sizes[0] and docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_odd_documents(spark, odd):
    assert run(spark, odd).count() > 0


def test_empty_table(spark, odd, scratch):
    for name in ("documents", "labels"):
        table(spark, odd, name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert run(spark, scratch).count() == 0
