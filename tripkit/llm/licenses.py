"""Find licence notices in documents with ordered signature rules.

A keyword prefilter decides which of several hundred patterns run on a text.
Detections that lie inside a stronger one are dropped. The work is one pass
over the documents without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.license_rules import Rule, signature_rules

#: Phrases whose every occurrence is reported, whatever else is found there.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Lower-cases A-Z and turns every other ASCII character that is neither a
#: letter nor a digit into a space; bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, n_detections long"
)


def outermost(found: list[tuple[int, int, int, int]]) -> list[int]:
    """Indexes of the detections that no stronger detection contains.

    ``found`` holds (priority, start, end, rule). A lower priority is
    stronger, then the longer one, then the earlier rule; of equal ones the
    first stays.
    """
    order = sorted(range(len(found)), key=lambda i: (found[i][0], found[i][1] - found[i][2], found[i][3], found[i][1]))
    starts: list[int] = []  # kept intervals that contain no other, by start
    ends: list[int] = []  # their ends, ascending too
    kept = []
    for i in order:
        _, start, end, _ = found[i]
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append(i)
        low = at - 1 if at and starts[at - 1] == start else at
        high = at
        while high < len(starts) and ends[high] <= end:
            high += 1
        starts[low:high], ends[low:high] = [start], [end]
    return kept


class Scanner:
    """Patterns grouped by their first keyword, and the reported phrases."""

    def __init__(self, phrases: dict[str, str], rules: list[Rule]):
        # Ranks below every rule's priority keep phrases from being dropped.
        pinned = [
            Rule(label, 0, 1.0, tuple(words.split()), words) for words, label in phrases.items()
        ]
        self.n_pinned = len(pinned)
        self.rules = pinned + rules
        self.by_word: dict[bytes, list[tuple[int, frozenset[bytes], object]]] = {}
        for i, rule in enumerate(self.rules):
            words = [w.encode() for w in rule.keywords]
            self.by_word.setdefault(words[0], []).append((i, frozenset(words[1:]), rule.compiled()))

    def scan(self, text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
        present = set(words)
        gates = self.by_word.keys() & present
        if not gates:
            return len(words), 0, None, None, "", "", 0.0, 0
        line = b" " + b" ".join(words) + b" "
        found = [
            (self.rules[i].priority, m.start(), m.end(), i)
            for gate in gates
            for i, others, pattern in self.by_word[gate]
            if others <= present
            for m in pattern.finditer(line)
        ]
        base = [f for f in found if f[3] < self.n_pinned]
        kept = [self.rules[found[i][3]] for i in outermost(found)]
        starts = [f[1] for f in base]
        base_labels = {self.rules[f[3]].label for f in base}
        labels = base_labels | {rule.label for rule in kept}
        return (
            len(words),
            len(base),
            line.count(b" ", 0, min(starts)) if base else None,
            line.count(b" ", 0, max(starts)) if base else None,
            ",".join(sorted(base_labels)),
            ",".join(sorted(labels)),
            max((rule.confidence for rule in kept), default=0.0),
            len(kept),
        )


@lru_cache(maxsize=4)
def _scanner(phrases: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(dict(phrases), signature_rules())


def license_notices(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """A struct describing the licence notices of one text column.

    * ``n_words``: words of the text (ASCII letters and digits, and any
      non-ASCII character; A-Z lower-cased)
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: how often the
      given phrases occur, the first and last word at which one starts, their
      labels
    * ``labels``: those labels and the ones of every signature that no
      stronger signature contains
    * ``score``: confidence of the strongest detection, 0 without any
    * ``n_detections``: detections left

    Null and empty texts have no words and no labels.
    """
    key = tuple(phrases.items())

    @F.pandas_udf(RESULT)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(key)
        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in texts:
            found = pd.DataFrame([scanner.scan(t) for t in batch], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """One row per row of ``docs``: its id and the fields of
    :func:`license_notices`. Other columns are not read; repeated rows and
    null ids each keep their own row."""
    found = docs.select(F.col(id_col), license_notices(F.col(text_col), phrases).alias("found"))
    return found.select(id_col, "found.*")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document in the folder."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
