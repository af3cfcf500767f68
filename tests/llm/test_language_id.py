"""Language identification on made-up text of two invented languages."""

import random
from collections import Counter

from tripkit.llm import language_id

SYLLABLES = {"xa": ["ka", "to", "mi", "re"], "yb": ["schl", "urg", "ein", "öß"]}


def text(lang: str, seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_ngrams_of_long_texts_are_counted_once(monkeypatch):
    words = text("yb", 1, 400).split()
    padded = [f" {w} " for w in words]
    want = Counter(p[i : i + n] for p in padded for n in range(2, 5) for i in range(len(p) - n + 1))
    want += Counter(c for w in words for c in w)
    # A word's last space is the next one's first, but no n-gram is only a space.
    line = language_id.letters("1" + "--".join(words) + "!?")
    whole = language_id.counted(line)
    assert sorted(whole[1]) == sorted(want.values())
    monkeypatch.setattr(language_id, "_AT_ONCE", 50)
    parts = language_id.counted(line)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_held_out_texts(spark):
    rows = [(i, text(("xa", "yb")[i % 2], i, 1 + i % 40), ("xa", "yb")[i % 2], "x") for i in range(300)]
    rows += [(1001, None, "xa", "x"), (1002, "", None, "x"), (1003, "12 ²½!", "yb", "x"), (None, text("xa", 9, 30), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    held_out = [i for i in range(300) if got[i].held_out]
    assert 60 < len(held_out) < 140
    assert all(got[i].lang_pred == ("xa", "yb")[i % 2] for i in held_out)
    assert {got[i].lang_pred for i in (1001, 1002, 1003)} == {"und"}
    assert got[None].lang_pred == "xa" and all(0 <= r.score <= 1 for r in got.values())


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language_id.identify_languages(docs).first().lang_pred == "und"
    assert language_id.identify_languages(docs.limit(0)).count() == 0
