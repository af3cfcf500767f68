"""Remove boilerplate lines that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.storage import written


def _site(host: Column) -> Column:
    return F.xxhash64(host)  # rows without a host form a site of their own


def boilerplate_lines(
    docs: DataFrame, host_col: str, text_col: str, max_ratio: float, few_pages: int
) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: those on more than
    ``max_ratio`` of its pages, and on more than ``few_pages`` or half of all.

    Versions of one page count as one page together, so that copies don't turn
    an article into boilerplate. Texts with the same lines are one page. Where
    most lines of a page are on others too, the median line tells how many
    versions there are, and the page counts for its share of one.

    A site's list is short at any size: it has at most
    1 / ``max_ratio`` times as many entries as an average page has lines.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))
    pages = docs.select(_site(F.col(host_col)).alias("site"), hashes.alias("lines")).distinct()
    pages = written(pages.withColumn("page", F.xxhash64("lines")), "pages")

    each_line = pages.select("site", "page", F.size("lines").alias("n_lines"), F.explode("lines").alias("line"))
    repeated = each_line.groupBy("site", "line").agg(F.count("*").alias("on_pages")).where("on_pages > 1")
    shared = (
        each_line.join(written(repeated, "repeated-lines"), ["site", "line"])
        .groupBy("site", "page", "n_lines")
        .agg(F.array_sort(F.collect_list(F.struct("on_pages", "line"))).alias("shared"))
    )
    # The lower median of all lines' pages; lines of this page alone come first.
    own = F.col("n_lines") - F.size("shared")
    median = F.get("shared", F.floor((F.col("n_lines") - 1) / 2).cast("int") - own)["on_pages"]
    versions = F.when(own > (F.col("n_lines") - 1) / 2, 1).otherwise(median)
    shared = written(shared.select("site", "shared.line", (1 / versions).alias("weight")), "page-weights")

    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    copies = shared.groupBy("site").agg(F.sum(1 - F.col("weight")).alias("copies"))
    total = F.col("pages") - F.coalesce("copies", F.lit(0.0))
    enough = F.greatest(max_ratio * total, F.least(total / 2, F.lit(float(few_pages))))
    sites = totals.join(copies, "site", "left").select("site", enough.alias("enough"))
    return (
        shared.select("site", "weight", F.explode("line").alias("line"))
        .groupBy("site", "line")
        .agg(F.round(F.sum("weight"), 6).alias("pages"))
        .join(sites, "site")
        .where((F.col("pages") >= 2) & (F.col("pages") > F.round("enough", 6)))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.02,
    few_pages: int = 4,
) -> DataFrame:
    """``docs`` with its rows and columns, without boilerplate lines in the text.

    Every such line goes, whatever share of its text it makes up; a text of
    nothing else becomes empty. Null texts stay null and blank lines stay. Rows
    without a host form a site of their own.
    """
    common = written(boilerplate_lines(docs, host_col, text_col, max_ratio, few_pages), "boilerplate")
    names = docs.columns
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), _site(F.col(host_col)).alias("site")
    ).join(common, "site", "left")
    text = F.col("row")[text_col]
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("boilerplate", F.xxhash64(line))), "\n"
    )
    new_text = F.when(F.col("boilerplate").isNotNull(), kept).otherwise(text)
    return rows.select(*[new_text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names])


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the folder without its source's boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
