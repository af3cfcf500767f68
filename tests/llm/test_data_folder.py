"""Every corpus operation over the whole tables of a data folder."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripkit.llm import (
    decontamination,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
)


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def ids(df, key):
    return sorted(row[0] for row in df.select(key).collect())


def test_found_items_and_lines_belong_to_documents(spark, data_dir):
    docs = set(ids(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), "doc_id"))
    for job in (decontamination.benchmark_contamination, line_dedup.document_line_dedup):
        assert set(ids(job(spark, data_dir), "doc_id")) <= docs


def _assert_whole(pieces):
    """Every document's pieces follow each other from its first id to its last."""
    lengths = pieces.groupBy("doc_id").agg(
        F.sum("length").alias("n"), F.max(F.col("start") + F.col("length")).alias("end"), F.max("doc_tokens").alias("all")
    )
    assert lengths.where("n != all OR end != all").count() == 0


def test_packing_keeps_every_token(spark, data_dir):
    pieces = packing.packed_documents(spark, data_dir).cache()
    _assert_whole(pieces)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    assert ids(pieces.select("doc_id").distinct(), "doc_id") == ids(docs, "doc_id")


def test_pipeline_keeps_what_no_stage_drops(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    _assert_whole(pieces)
    kept = set(ids(pieces, "doc_id"))
    scored = quality_model.document_quality(spark, data_dir)
    assert kept and kept <= set(ids(scored.where("predicted = 1"), "doc_id"))
    assert not kept & set(ids(decontamination.benchmark_contamination(spark, data_dir), "doc_id"))
