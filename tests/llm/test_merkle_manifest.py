"""The manifest against a tree that is built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tripkit.llm import merkle_manifest as merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, per node, its siblings."""
    where, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_at, at in enumerate(where):
            siblings[leaf_at] += nodes[at ^ 1 : (at ^ 1) + 1]
        where = [at // 2 for at in where]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_against_a_tree_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    ids = {"en": [*range(-70, 30, 3), 2**62, -(2**63), 63, 64], "é": [5], None: [1, 2, 3], "": [7, 9, 9, 9, None, None, 8]}
    rows = [(i, lang, f"text {lang} {n}" if n % 5 else None, "x", "y") for lang, group in ids.items() for n, i in enumerate(group)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string, node string")
    got = merkle.build_manifest(docs, "doc_id", "lang", ["doc_id", "lang", "text"], keep=("doc_id", "lang", "text"))
    got = merkle.verified(got, "leaf").withColumn("proof_sha256", merkle.proof_digest(F.col("proof"))).collect()

    subtrees = []
    for lang in sorted(ids, key=lambda x: (x is not None, (x or "").encode())):
        found = [(i is not None, i, leaf(i, lang, text)) for i, own, text, *_ in rows if own == lang]
        leaves = [d for *_, d in sorted(found, key=lambda f: (f[0], f[1] or 0, f[2]))]
        subtrees.append((leaves, *tree(leaves)))
    root, above = tree([t[1] for t in subtrees])
    want = sorted(
        (own, subroot, digest("".join(below[at] + above[n])))
        for n, (leaves, subroot, below) in enumerate(subtrees)
        for at, own in enumerate(leaves)
    )
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in got) == want
    assert all(r.verified and r.root == root and r.leaf == leaf(r.doc_id, r.lang, r.text) for r in got)


def test_altered_rows_are_found(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "'en' AS lang", "id AS text")
    manifest = merkle.build_manifest(docs, "doc_id", "lang", ["text"], keep=("doc_id", "text"))
    text = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text").cast("string"))
    found = merkle.verified(manifest.withColumn("later", merkle.leaf_digest(text)), "later")
    assert [r.doc_id for r in found.where("NOT verified").collect()] == [7]


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.build_manifest(none, "doc_id", "lang", ["text"]).count() == 0
