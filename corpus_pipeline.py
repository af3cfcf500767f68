"""Turn a folder of documents into packed training sequences.

Each stage works on everything the stage before it kept. Its result is written
to the shared folder and read back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.decontamination import drop_contaminated
from tripkit.llm.line_dedup import drop_boilerplate
from tripkit.llm.near_duplicates import drop_near_duplicates
from tripkit.llm.packing import pack_documents
from tripkit.llm.quality_model import keep_good
from tripkit.llm.storage import written


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model doesn't reject."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each source's boilerplate lines and bring ``n_chars`` up to date."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what is left into sequences of 2048 tokens. The tokenizer file lies
    in the folder that the environment variable TOKENIZER_DIR names."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", reject_low_quality),
    ("boilerplate", remove_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", remove_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
