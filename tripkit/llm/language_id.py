"""Tell a text's language by the ranks of its most frequent n-grams.

A language's profile lists its most frequent letter n-grams in order. A text's
own list is compared with every profile: each n-gram counts by how many places
it is out of order, and the profile with the smallest sum wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Length of the longest n-gram.
LONGEST = 4
#: N-grams in a profile and in a text's list.
PROFILE_SIZE = 400
#: The answer for texts without a letter.
UNKNOWN = "und"

_SPACE = ord(" ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Letters whose n-grams are counted at once, which bounds the memory.
_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def letters(text: str) -> np.ndarray:
    """Code points of the text's words in lower case, one space around each."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    known = _is_letter()[codes]
    repeated = ~(known[1:] | known[:-1])
    return np.where(known, codes, _SPACE)[np.concatenate([[True], ~repeated])].astype(np.uint64)


def ngrams(codes: np.ndarray) -> np.ndarray:
    """64-bit codes of all n-grams that lie within one word and its spaces."""
    space = codes == _SPACE
    found, joined, inside = [codes[~space]], codes, np.zeros(len(codes), bool)
    for n in range(2, LONGEST + 1):
        joined = joined[:-1] * _FACTOR + codes[n - 1 :]
        inside = inside[:-1] | space[n - 2 : -1] if n > 2 else inside[:-1]
        found.append(joined[~inside])
    return np.concatenate(found)


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and how often each occurs."""
    if len(codes) <= _AT_ONCE:
        return np.unique(ngrams(codes), return_counts=True)
    spaces = np.flatnonzero(codes == _SPACE)
    cuts = np.unique(spaces[np.searchsorted(spaces, np.arange(0, len(codes) - 1, _AT_ONCE))])
    parts = [
        np.unique(ngrams(codes[low : high + 1]), return_counts=True)
        for low, high in zip(cuts, [*cuts[1:], len(codes) - 1], strict=True)
    ]
    found, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return found, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Per language, the codes of its most frequent n-grams in order.

    All rows with a text and a language count. What reaches the driver is
    ``PROFILE_SIZE`` codes for each language, at any size of the corpus.
    """
    schema = pa.schema([("lang", pa.string()), ("ngram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        sizes: dict[str, int] = {}

        def counts(lang: str) -> pa.RecordBatch:
            codes, n = counted(np.concatenate([[np.uint64(_SPACE)], *waiting.pop(lang)]))
            return pa.record_batch([pa.array([lang] * len(n)), pa.array(codes.view(np.int64)), pa.array(n)], schema=schema)

        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.setdefault(lang, []).append(letters(text)[1:])
                sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
                if sizes[lang] >= _AT_ONCE:
                    sizes[lang] = 0
                    yield counts(lang)
        for lang in list(waiting):
            yield counts(lang)

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    best_first = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (
        known.mapInArrow(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= PROFILE_SIZE)
    )
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return profiles


class RankOrder:
    """Compares texts with profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p], np.int64).view(np.uint64))
        # One more row for n-grams that no profile has.
        self.places = np.full((len(self.codes) + 1, len(self.languages)), -1, np.int64)
        for column, lang in enumerate(self.languages):
            at = np.searchsorted(self.codes, np.array(profiles[lang], np.int64).view(np.uint64))
            self.places[at, column] = np.arange(len(at))

    def best(self, text: str) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the
        largest possible one. N-grams that are equally frequent share a range
        of places and are out of place by the distance to that range."""
        codes, n = counted(letters(text))
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        order = np.lexsort((codes, -n))[:PROFILE_SIZE]
        ascending = np.sort(n)
        first = len(n) - np.searchsorted(ascending, n[order], "right")
        last = len(n) - np.searchsorted(ascending, n[order], "left") - 1
        at = np.minimum(np.searchsorted(self.codes, codes[order]), len(self.codes) - 1)
        places = self.places[np.where(self.codes[at] == codes[order], at, len(self.codes))]
        out = np.maximum(np.maximum(first[:, None] - places, places - last[:, None]), 0)
        distance = np.where(places < 0, PROFILE_SIZE, np.minimum(out, PROFILE_SIZE)).sum(axis=0)
        nearest = int(distance.argmin())
        return self.languages[nearest], float(1 - distance[nearest] / (PROFILE_SIZE * len(order)))


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column. Null texts
    and those without a letter are "und" with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks = RankOrder(profiles)
        for batch in batches:
            yield pd.DataFrame([ranks.best(t) for t in batch], columns=["lang_pred", "score"])

    letters = F.when(text.rlike(r"\p{L}"), text)
    return identify(F.coalesce(letters, F.lit("")))


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``lang_pred`` and
    ``score`` (0 to 1).

    A third of the rows, chosen by a hash of their id, is held out; profiles
    are learned from the others where they have a language. Rows without an id
    aren't held out. Without any known language, every answer is "und".
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
    profiles = language_profiles(docs.where(~held_out), text_col, lang_col)
    found = docs.select(id_col, held_out.alias("held_out"), language_of(F.col(text_col), profiles).alias("found"))
    return found.select(id_col, "held_out", "found.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document in the folder."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
