"""Intermediate tables and word shingles that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.workspace import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The copy survives lost executors, and Spark knows its true size, so a join
    with it is broadcast only where it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_shingles(docs: DataFrame, text: Column, *keep: Column, words: int = 5, short: bool = False) -> DataFrame:
    """The columns ``keep`` and ``shingles``, the distinct 64-bit hashes of
    every run of ``words`` words.

    Words are runs of letters and digits, compared in lower case. Texts with
    fewer words have no shingles, or one of all their words if ``short``. Null
    and empty texts have none.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def shingles(hashes: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - words),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]),
        )
        few = F.array(F.xxhash64(hashes)) if short else F.array().cast("array<long>")
        return (
            F.when(F.size(hashes) >= words, F.array_distinct(runs))
            .when(F.size(hashes) > 0, few)
            .otherwise(F.array().cast("array<long>"))
        )

    # The one-element array binds the hashes. As a column of their own, Spark
    # could move their expression into the lambda and split the text each time.
    hashes = F.transform(split, lambda w: F.xxhash64(w))
    return docs.select(*keep, F.transform(F.array(hashes), shingles)[0].alias("shingles"))
