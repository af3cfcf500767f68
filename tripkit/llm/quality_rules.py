"""Keep or reject documents by a table of thresholds.

Every statistic is a Spark column expression, and the table compiles into one
projection: no user function, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space, which separates words; any other character is part of one.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent short words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the of and to in is that it was for on are as with "
    "le la les de des et est en un une du que dans pour "
    "der die das und ist von den mit ein eine dem zu für "
    "el los las y por con del se para al"
).split()


@dataclass(frozen=True)
class Threshold:
    """A statistic's allowed range; an absent end is open. Texts with fewer
    than ``from_words`` words are not judged by it."""

    statistic: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


THRESHOLDS = [
    Threshold("n_words", least=1),
    Threshold("mean_word_chars", least=2, most=25, from_words=20),
    Threshold("symbol_ratio", most=0.25),  # symbols per word
    Threshold("stop_word_ratio", least=0.01, from_words=100),
    Threshold("dup_line_ratio", most=0.5),  # repeated lines of all lines with a word
    Threshold("capital_ratio", most=0.5, from_words=20),  # A-Z of A-Z and a-z
]


def _n_chars(text: Column, of: str) -> Column:
    """How many characters of ``text`` are in ``of``."""
    return F.length(text) - F.length(F.translate(text, of, ""))


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and the whole text's statistics.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words that lie in a window of five words
    found more than once in the text, ``n_dup_lines`` the lines with a word
    that equal an earlier line. Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    # Each step refers to the step before more than once, so Spark keeps them
    # as separate projections and computes the arrays once.
    split = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    split = split.select(
        "id",
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _n_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        _n_chars(text, upper).alias("n_upper"),
        _n_chars(text, upper.lower()).alias("n_lower"),
    )
    hashed = split.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = hashed.select(
        "*",
        F.when(
            F.col("n_words") >= 5,
            F.transform(
                F.sequence(F.lit(0), F.col("n_words").cast("int") - 5),
                lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(5)]),
            ),
        )
        .otherwise(F.array().cast("array<long>"))
        .alias("windows"),
    )
    # Only texts with a repeated window need to know where those lie.
    sorted_windows = windows.select(
        "*",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
        ).alias("ranked"),
    )
    repeated = sorted_windows.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    "ranked",
                    lambda x, k: (x["w"] == F.get("ranked", k - 1)["w"])
                    | (x["w"] == F.get("ranked", k + 1)["w"]),
                ),
                lambda x: x["i"],
            )
        ).alias("places"),
    )
    # A window adds its five words, less those that the next one covers too.
    covered = F.aggregate(
        F.transform(
            "places", lambda p, k: F.least(F.lit(5), F.coalesce(F.get("places", k + 1) - p, F.lit(5)))
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    n_lines = F.size("lines")
    n_dup_lines = (n_lines - F.size(F.array_distinct("lines"))).cast("long")
    stop_words = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    some_words = F.greatest(F.col("n_words"), F.lit(1))
    return repeated.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        n_dup_lines.alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.col("word_chars") / some_words).alias("mean_word_chars"),
        (F.col("n_symbols") / some_words).alias("symbol_ratio"),
        (F.size(stop_words) / some_words).alias("stop_word_ratio"),
        (n_dup_lines / F.greatest(n_lines, F.lit(1))).alias("dup_line_ratio"),
        (F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))).alias(
            "capital_ratio"
        ),
    )


def passes(thresholds: list[Threshold]) -> Column:
    """The table as one boolean expression over the statistics."""
    verdict = F.lit(True)
    for rule in thresholds:
        value = F.col(rule.statistic)
        fits = F.lit(True)
        if rule.least is not None:
            fits = fits & (value >= rule.least)
        if rule.most is not None:
            fits = fits & (value <= rule.most)
        verdict = verdict & ((F.col("n_words") < rule.from_words) | fits)
    return verdict


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    thresholds: list[Threshold] = THRESHOLDS,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """One row per row of ``docs``: its id, statistics, ``base_failed`` (too
    few words, or too many of them in repeated windows) and ``kept``, true
    where that holds for neither reason and every threshold is met. Null and
    empty texts fail. Other columns are not read."""
    stats = text_statistics(docs, id_col, text_col)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return stats.withColumns({"base_failed": failed, "kept": ~failed & passes(thresholds)})


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document in the folder."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
