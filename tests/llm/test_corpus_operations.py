"""The corpus operations against brute force and exact round trips, on small
made-up rows with nulls, empty texts, repeated rows and clashing columns."""

import gzip
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
    token_counts,
    url_filter,
    web_archive,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, row string, shingles string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "edited"
    return [
        (1, base), (2, base), (3, " ".join(edited)), (4, prose(2, 90)), (5, None), (6, ""),
        (7, "two words"), (8, "Two words!"), (None, prose(3, 40)), (9, prose(4, 30)), (9, prose(4, 30)),
        (10, prose(5, 9000)), (11, prose(6, 50) + "\n" + prose(7, 25) + "\n" + prose(8, 50)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in texts], DOCS)


def test_license_notices(spark):
    rows = [
        (1, "Released under the MIT License. Under the MIT license!"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "mit der CC BY-NC 4.0"),
        (4, None),
        (5, "SPDX-License-Identifier: GPL-3.0-only"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (9, 2, 1, 5)
    assert got[2].labels == "apache-2,apache-2.0"
    assert (got[3].base_labels, got[3].first_word) == ("cc-by-nc", 2)
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].labels) == (0, 0, None, "")
    assert "gpl-3.0" in got[5].labels and got[5].score == 1.0


def test_short_forms_of_licences(spark):
    forms = {
        "GPLv3": "gpl-3.0", "GNU GPL version 3": "gpl-3.0", "Apache-2.0": "apache-2.0", "MIT-licensed": "mit",
        "the FreeBSD License": "bsd-2-clause", "GNU GPL": "gpl", "LGPL 2.1": "lgpl-2.1", "submit licensed work": "",
    }
    docs = spark.createDataFrame([(f"code, {form}, 2020",) for form in forms], "text string").withColumn("doc_id", F.col("text"))
    got = {r.doc_id[6:-6]: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert got == forms


def test_contained_detections_are_dropped():
    # priority, start, end, rule
    found = [(2, 0, 10, 0), (3, 2, 5, 1), (1, 4, 8, 2), (3, 8, 12, 3), (2, 0, 10, 0)]
    assert sorted(licenses.outermost(found)) == [0, 2, 3]


def test_contained_benchmarks(spark, docs, texts):
    passage = " ".join(texts[11][1].split()[4000:4030])
    items = [(1, passage), (2, prose(99, 30)), (3, None), (4, "too short"), (None, passage)]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contained(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(10, 1, 1.0)]
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 1


def test_containment_against_brute_force(spark):
    """Items of all sizes inside documents, with a few of their words changed."""
    rng = random.Random(12)
    items, docs = [], []
    for n in range(60):
        words = prose(100 + n, rng.choice([5, 6, 9, 14, 30, 45, 70, 160])).split()
        items.append((n, " ".join(words)))
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                changed[rng.randrange(len(words))] = "changed"
            docs.append((len(docs), f"{prose(n, rng.choice([0, 300]))} {' '.join(changed)} {prose(n + 1, 40)}"))

    def runs(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {}
    for i, item in items:
        for d, text in docs:
            shared = len(runs(item) & runs(text)) / len(runs(item))
            if shared >= 0.8:
                want[d, i] = shared
    found = decontamination.find_contained(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == pytest.approx(want)
    assert any(share < 1 for share in want.values()) and len(want) < len(docs)


def test_web_archives_round_trip(spark, tmp_path):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>"
    rows = [(3, "http://b.org/", html), (2, "http://a.org/x", html), (4, None, None), (None, "http://c.org", html)]
    rows += [(-5, "http://d.org/", "<p>"), (-1, "http://d.org/1", "<p>")]
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in web_archive.index_archives(spark, path).collect()}
    assert len(got) == 6
    assert [(got[i].record_type, got[i].refers_to) for i in (-5, -1)] == [("response", None), ("revisit", -5)]
    assert (got[2].record_type, got[2].refers_to, got[2].payload_bytes) == ("response", None, len(html.encode()))
    assert [(got[i].record_type, got[i].refers_to) for i in (3, None)] == [("revisit", 2)] * 2
    assert got[3].payload_digest == got[2].payload_digest
    assert (got[4].payload_bytes, got[4].payload_digest) == (0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")


def test_archives_against_brute_force(spark, tmp_path):
    """Captures of several archives in several key ranges; each is read by its offset."""
    rng = random.Random(8)
    bodies = ["", "\r\n\r\n", *(prose(i, 9000 if i % 9 == 0 else 20) for i in range(30))]
    pages = [(i, f"http://{rng.choice('abc')}.org/{rng.randint(0, 3)}", rng.choice(bodies)) for i in range(200)]
    path = str(tmp_path / "archives")
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archive.write_archives(rows, path, records_per_file=30)
    got = web_archive.index_archives(spark, path, range_size=40).collect()
    assert [r.page_id for r in got] == [i for i, url, _ in sorted(pages, key=lambda p: (web_archive.url_key(p[1]), p[0]))]
    assert len({r.archive for r in got}) >= 7
    first = {}
    for i, _, html in pages:
        first.setdefault(html, i)
    for r in got:
        _, url, html = pages[r.page_id]
        assert r.refers_to == (None if first[html] == r.page_id else first[html])
        with open(f"{path}/{r.archive}", "rb") as archive:
            headers, block = web_archive.read_record(archive, r.record_offset)
        assert (headers["warc-target-uri"], headers["warc-type"]) == (url, r.record_type)
        assert block.partition(b"\r\n\r\n")[2].decode() == (html if r.record_type == "response" else "")
    with gzip.open(f"{path}/{got[0].archive}") as archive:  # other readers see one plain archive
        assert archive.read().count(b"WARC/1.1\r\n") == sum(r.archive == got[0].archive for r in got)


def test_merging_runs():
    rng = random.Random(3)
    for k in range(7):
        runs = [sorted((rng.randint(0, 20),) for _ in range(rng.randint(0, 9))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_quality_model_on_held_out_rows(spark):
    def junk(i: int) -> str:
        return " ".join(w + "%%%" for w in prose(i, 60).split())

    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 60)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    held_out = quality_model.score_quality(docs, labels).where("held_out AND doc_id IS NOT NULL").collect()
    assert held_out and all(r.predicted == int(r.doc_id % 4 != 0) for r in held_out)
    none = quality_model.score_quality(docs, labels.limit(0))
    assert {r.score for r in none.collect()} == {0.5}


def test_url_verdicts(spark):
    urls = [
        "http://a.com/x", "https://M.Example.com/en/1", "https://www.example.com/en/1",
        "http://x.net/es/?q", "http://xnet/es/", None, "no scheme",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages).orderBy("page_id").collect()]
    assert got[:4] == [
        ("a.com", "com/", "allow"),
        ("m.example.com", "example.com/en/", "block"),
        ("www.example.com", "www.example.com/en/", "allow"),
        ("x.net", "net/es/", "block"),
    ]
    assert got[4][1] is None and got[5:] == [("", None, "allow")] * 2


def test_quality_rules_against_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(["a ", "b ", "# ", "\n", "é|", "c\t"], k=60))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, prose(1, 300))]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r, (_, text) in zip(sorted(got, key=lambda r: r.doc_id), rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_words, r.word_chars, r.n_symbols) == want
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
    assert {r.doc_id: r.kept for r in got}[102]


def test_boilerplate_lines(spark):
    rows = [(i, f"{prose(i, 30)}\nsubscribe now\n{prose(-i, 30)}", "s") for i in range(1, 20)]
    rows += [(50, None, None), (51, "subscribe now", "s"), (52, "x\nsubscribe now", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(got[i] == f"{prose(i, 30)}\n{prose(-i, 30)}" for i in range(1, 20))
    assert (got[50], got[51], got[52]) == (None, "", "x\nsubscribe now")


def test_boilerplate_goes_from_short_pages_and_copies_stay(spark):
    passage = prose(500, 60)
    rows = [(i, f"{prose(i, 4)}\n{passage}", "s") for i in range(1, 20)]
    rows += [(i, f"{prose(600, 20)}\n{prose(601, 20)}", "s") for i in range(100, 110)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(got[i] == prose(i, 4) for i in range(1, 20))
    assert all(got[i] == f"{prose(600, 20)}\n{prose(601, 20)}" for i in range(100, 110))


def test_near_copies_keep_their_article(spark):
    article = [prose(700 + n, 20) for n in range(10)]
    rows = [(i, f"{prose(i, 20)}\n{prose(-i, 20)}\nsubscribe now", "s") for i in range(1, 201)]
    for n in range(8):
        rows.append((300 + n, "\n".join([*article[:n], f"edited {n}", *article[n + 1 :], "subscribe now"]), "s"))
    rows += [(400 + i, f"{prose(900 + i, 9)}\nour site", "tiny") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(got[i] == text.rpartition("\n")[0] for i, text, _ in rows)


def test_boilerplate_against_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for i in range(150):
        lines = [rng.choice([f"own {i} {k}", f"often {rng.randrange(6)}", f"rare {rng.randrange(60)}"]) for k in range(rng.randint(1, 6))]
        rows.append((i, "\n".join(lines), rng.choice("aaab") if i < 140 else None))
    want = {}
    for site in {s for *_, s in rows}:
        pages = {tuple(dict.fromkeys(t.split("\n"))) for _, t, s in rows if s == site}
        on_pages = {x: sum(x in p for p in pages) for p in pages for x in p}
        weight = {p: 1 / sorted(on_pages[x] for x in p)[(len(p) - 1) // 2] for p in pages}
        total = sum(weight.values())
        for line in on_pages:
            found = round(sum(w for p, w in weight.items() if line in p), 6)
            want[site, line] = found >= 2 and found > round(max(0.1 * total, min(total / 2, 4)), 6)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs, max_ratio=0.1).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if not want[s, x]) for i, t, s in rows}
    assert any(want.values())


def test_token_counts_of_chunks():
    counter = token_counts.ChunkedCounter(f"{TOKENIZERS}/piece_bpe_32k.model", 200, 20)
    for text in (prose(1, 900), "é ü  " + prose(2, 500).replace("e", "é"), "x" * 1500, "a\n b " * 300, " " * 700):
        assert counter.count_all([text, "a b"]) == [len(counter.model.encode(text)), 2]


def test_texts_without_spaces_are_not_encoded_over_and_over():
    counter = token_counts.ChunkedCounter(f"{TOKENIZERS}/piece_bpe_32k.model", 200, 20)
    text, encoded = "abcdefghij" * 2000, []
    starts = counter._starts
    counter._starts = lambda t, start, end: encoded.append(end - start) or starts(t, start, end)
    assert counter.count_all([text]) == [len(counter.model.encode(text))]
    assert sum(encoded) < 4 * len(text)


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file).collect()
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    for doc_id in set(want) - {9}:
        at = 0
        for p in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            ids = np.array(want[doc_id][at : at + p.length], "<u4")
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(ids.tobytes()))
            at += p.length
        assert at == len(want[doc_id])
    lengths = {}
    for p in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())


def test_long_white_space_is_packed():
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000):
        want = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
        assert packing.token_ids(file, text).tolist() == want


def test_windows_hold_the_target_mixture(spark):
    amounts = {"a": 900, "b": 400, "c": 250, None: 50}
    rows = [(n, prose(n, 40), s) for n, s in enumerate(s for s, k in amounts.items() for _ in range(k))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    shares = {"a": 2, "b": 1, "c": 1, "nowhere": 0.0}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        packed = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", window_tokens=8192, sequence_tokens=1024, shares=shares)
        pieces = packed.orderBy("sequence_id", "offset").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {p.doc_id for p in pieces} == set(range(len(rows)))
    longest = max(p.doc_tokens for p in pieces)
    mixed = [p for p in pieces if p.sequence_id >> 40 == 0]  # nothing was carried over yet
    last_c = max(i for i, p in enumerate(mixed) if p.source == "c")
    sent, windows = {}, 0
    for p in mixed[: last_c - 20]:
        sent[p.source] = sent.get(p.source, 0) + p.length
        if sum(sent.values()) >= 8192:
            total, windows = sum(sent.values()), windows + 1
            off = {s: sent.get(s, 0) - total * share for s, share in (("a", 0.5), ("b", 0.25), ("c", 0.25))}
            assert max(map(abs, off.values())) <= 3 * longest, (off, longest, windows)
            sent = {}
    assert windows >= 2


def test_special_tokens_inside_texts():
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    text = "a <|endoftext|> b  c\n d'll 12é"
    ids = packing._encoder(file).encode_to_numpy(text, allowed_special="all").tolist()
    assert ids == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
