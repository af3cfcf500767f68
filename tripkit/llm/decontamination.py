"""Find benchmark items inside documents.

A short item covers only a sliver of a long document, so their similarity says
little; what counts is the share of the item's shingles that the document
holds. Items are partitioned by size. Each partition has MinHash sketches of its
own length, the smallest shingle hashes of its items, and documents are searched
for them. The part of a sketch that a document holds tells whether it can hold
the item; if so, all shingles are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.storage import word_shingles, written


def lacking(n_shingles: Column, containment: float) -> Column:
    """Shingles that a document may lack of an item which it still contains."""
    return F.floor((1 - containment) * n_shingles + 1e-9).cast("int")


def item_sketches(items: DataFrame, containment: float, largest: int) -> DataFrame:
    """``item_id``, ``shingle`` and ``needed`` for every hash of the sketches of
    ``items`` (``item_id`` and ``shingles``).

    A partition holds the items of up to twice the size of its smallest one. Its
    sketches have one hash more than its largest item may lack, so a document
    that contains an item holds ``needed`` hashes of the sketch for certain.
    Sketches stop growing at ``largest`` hashes; from there on one is needed, and
    missing them all has a chance below (1 - ``containment``) ** ``largest``.
    """
    size = F.size("shingles")
    partition = F.floor(F.log2(size.cast("double")))
    largest_item = F.pow(F.lit(2), partition + 1) - 1
    length = F.least(lacking(largest_item, containment) + 1, F.lit(largest), size)
    sketch = F.slice(F.sort_array("shingles"), F.lit(1), length)
    needed = F.greatest(length - lacking(size, containment), F.lit(1))
    return items.select("item_id", needed.alias("needed"), F.explode(sketch).alias("shingle"))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    largest_sketch: int = 16,
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least
    ``containment``: ``doc_id``, ``text_key`` (a hash of the document's text),
    ``item_id``, ``n_shared`` and ``containment``.

    Shingles are five words. Items with fewer words, or without an id, are too
    weak as evidence and match nothing; so do documents that short. Rows that
    repeat an id and a text give one pair. Other columns are not read.
    """
    by_item = word_shingles(items.where("item_id IS NOT NULL"), F.col("text"), F.col("item_id"))
    by_item = written(by_item.where(F.size("shingles") > 0).dropDuplicates(), "benchmark")
    sketches = written(item_sketches(by_item, containment, largest_sketch), "item-sketches")
    # Hashes above those of all sketches are in no document's signature.
    highest = sketches.agg(F.max("shingle")).first()[0]
    texts = docs.select("doc_id", "text", _text_key(F.col("text")).alias("text_key"))

    signature = F.filter("shingles", lambda shingle: shingle <= F.lit(highest).cast("long"))
    candidates = (
        word_shingles(texts, F.col("text"), F.col("text_key"))
        # Unlike explode, explode_outer adds no filter that makes the shingles twice.
        .select("text_key", F.explode_outer(signature).alias("shingle"))
        .join(sketches, "shingle")
        .groupBy("text_key", "item_id", "needed")
        .agg(F.count("*").alias("held"))  # more if a text is repeated
        .where("held >= needed")
        .select("text_key")
        .distinct()
    )
    candidates = written(candidates, "contamination-candidates")

    suspects = word_shingles(
        texts.join(candidates, "text_key", "left_semi"), F.col("text"), F.col("doc_id"), F.col("text_key")
    )
    shingles = by_item.select(
        "item_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle")
    )
    return (
        suspects.select("doc_id", "text_key", F.explode_outer("shingles").alias("shingle"))
        .join(shingles, "shingle")
        .groupBy("doc_id", "text_key", "item_id", "n_shingles")
        # At most n_shingles values per group; a set because rows may repeat.
        .agg(F.size(F.collect_set("shingle")).alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= containment)
        .select("doc_id", "text_key", "item_id", "n_shared", "containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, unchanged."""
    found = written(find_contained(docs, items).select("text_key").distinct(), "contaminated")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _text_key(F.col("text")).alias("text_key")
    )
    return rows.join(found, "text_key", "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found inside the folder's documents."""
    return find_contained(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )
