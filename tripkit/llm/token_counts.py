"""Count a tokenizer's tokens in documents of any length.

Short texts are encoded whole. Huge ones are encoded in overlapping chunks,
which are spliced where both encodings have a token boundary that no piece of
the vocabulary could cross, so the sum equals the whole text's count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The character that stands for a space in the pieces.
SPACE = "▁"
#: A space between two non-spaces.
STABLE = re.compile(f"[^ {SPACE}] [^ {SPACE}]")


class ChunkedCounter:
    """Token counts of a SentencePiece model, by overlapping chunks.

    A space between two non-spaces is a stable boundary if no piece of the
    vocabulary holds a space after another character: no merge can then join
    the text on both sides. With a vocabulary that has such pieces there is
    no such proof, and every text is encoded whole.
    """

    def __init__(self, model_file: str, chunk_chars: int, overlap_chars: int):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.provable = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def count_all(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk_chars else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [
            self.count_long(t) if len(t) > self.chunk_chars else n
            for t, n in zip(texts, counts, strict=True)
        ]

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` begin, in characters."""
        part = text[start:end]
        at = [p.begin for p in self.model.encode(part, return_type="proto").pieces]
        if not part.isascii():  # the model reports bytes
            lengths = [len(c.encode()) for c in part]
            chars, i, seen = [], 0, 0
            for b in at:
                while seen < b:
                    seen += lengths[i]
                    i += 1
                chars.append(i)
            at = chars
        return [start + a for a in at]

    def count_long(self, text: str) -> int:
        if not self.provable:
            return len(self.model.encode(text))
        start, end = 0, min(self.chunk_chars, len(text))
        counted_from, total = 0, 0
        current = self._starts(text, start, end)
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                next_start = max(start, end - overlap)
                if next_start > start and not STABLE.search(text, next_start, end):
                    overlap *= 2
                    continue
                # A chunk that can't be cut doubles, so its parts are encoded twice at most.
                step = self.chunk_chars if next_start > start else max(self.chunk_chars, end - start)
                next_end = min(end + step, len(text))
                following = self._starts(text, next_start, next_end)
                if next_start == start:
                    # No stable boundary anywhere: both chunks become one.
                    splice = counted_from
                    break
                splice = self._common_boundary(text, current, following, next_start, end, counted_from)
                if splice is not None:
                    break
                overlap *= 2
            total += sum(counted_from <= a < splice for a in current)
            start, end, counted_from, current = next_start, next_end, splice, following
        return total + sum(a >= counted_from for a in current)

    def _common_boundary(
        self, text: str, left: list[int], right: list[int], low: int, high: int, least: int
    ) -> int | None:
        """The last stable boundary that both encodings have inside the overlap."""
        both = {a for a in left if a > max(low, least)} & set(right)
        for a in sorted(both, reverse=True):
            if STABLE.match(text, a - 1, high):
                return a
        return None


@lru_cache(maxsize=4)
def _counter(model_file: str, chunk_chars: int, overlap_chars: int) -> ChunkedCounter:
    return ChunkedCounter(model_file, chunk_chars, overlap_chars)


def token_count(
    text: Column, model_file: str, chunk_chars: int = 50_000, overlap_chars: int = 500
) -> Column:
    """Tokens of a text column without begin or end tokens; null counts as
    empty. ``model_file`` must exist on every worker."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file, chunk_chars, overlap_chars)
        for batch in texts:
            yield pd.Series(counter.count_all(batch.fillna("").tolist()), dtype="int64")

    return count(text)


def count_tokens(
    docs: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 4096,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens``
    and whether they exceed ``limit``. Other columns are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of every document in the folder. ``tokenizer_dir``
    defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"))
