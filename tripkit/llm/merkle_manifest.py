"""A Merkle manifest of a dataset: one hash that vouches for every row.

Rows are leaves, ordered by id within their group. Their places come from
bitmaps, not from sorting the rows: per group, one bit for each id, in words of
64, and a directory that counts the bits before each word. A row's place is its
word's count and the bits below its own. Rows are then put into slot arrays of
1024 by place; each array is hashed into one node, until one node is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.llm.storage import written

#: Levels that one slot array is reduced by; it holds 2 ** LEVELS nodes.
LEVELS = 10


def leaf_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values: each its UTF-8 length, ":" and itself, or "-"
    for null."""
    values = [c.cast("string") for c in columns]
    lengths = [F.octet_length(v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(n, F.lit(":"), v), F.lit("-")) for n, v in zip(lengths, values, strict=True)]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""

    def step(node: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        pair = F.when(sibling["on_left"], F.concat(other, node)).otherwise(F.concat(node, other))
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, step)


def bit_directory(rows: DataFrame) -> DataFrame:
    """Per tree and word of 64 ids: its ``bits``, its number of ``rows``, those
    ``before`` it in the tree and the tree's ``total``."""
    key = ["tree", "has_id", "word"]
    words = rows.groupBy(*key).agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("rows")
    )
    # Ranges split large trees, so no task adds up a whole one.
    words = written(words.repartitionByRange(*key).withColumn("part", F.spark_partition_id()), "bitmaps")
    tree, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part")
    parts = words.groupBy("tree", "part").agg(F.sum("rows").alias("n")).select(
        "tree",
        "part",
        (F.sum("n").over(earlier) - F.col("n")).alias("before_part"),
        F.sum("n").over(tree).alias("total"),
    )
    within = Window.partitionBy("tree", "part").orderBy("has_id", "word")
    before = F.col("before_part") + F.sum("rows").over(within) - F.col("rows")
    return words.join(parts, ["tree", "part"]).select(*key, "bits", "rows", before.alias("before"), "total")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``id``, ``node``, ``row``) with the ``place`` of
    each in its tree and the tree's ``total``.

    Rows without an id come first, by their digest. Rows that share an id are
    ordered by their digest.
    """
    digest_number = F.conv(F.substring("node", 1, 15), 16, 10).cast("long")
    rows = (
        leaves.withColumn("has_id", F.col("id").isNotNull())
        .withColumn("number", F.coalesce(F.col("id").cast("long"), digest_number))
        .withColumn("word", F.shiftright("number", 6))
        .withColumn("bit", F.col("number").bitwiseAND(F.lit(63)).cast("int"))
    )
    directory = written(bit_directory(rows), "bit-directory")
    repeated = F.col("rows") > F.bit_count("bits")
    key = ["tree", "has_id", "word"]
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    in_order = Window.partitionBy(*key).orderBy("number", "node")
    columns = [F.col(c) for c in ("tree", "node", "row", "total")]
    alone = rows.join(directory.where(~repeated), key).select(*columns, (F.col("before") + below).alias("place"))
    ties = rows.join(directory.where(repeated), key).select(
        *columns, (F.col("before") + F.row_number().over(in_order) - 1).alias("place")
    )
    return alone.union(ties)


def proofs(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``row``, ``node``, ``proof`` (the siblings up to
    the tree's root, lowest first) and ``root`` of every node.

    ``nodes`` has ``tree``, ``place``, ``total``, ``node`` and ``row``.
    """
    block = F.shiftright("place", LEVELS).alias("block")
    slot = F.struct(F.col("place").bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int").alias("slot"), "node", "row")
    blocks = nodes.groupBy("tree", "total", block).agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    # A tree of n nodes has as many levels as n - 1 has binary digits.
    height = F.when(F.col("total") > 1, F.least(F.length(F.bin(F.col("total") - 1)), F.lit(LEVELS))).otherwise(0)

    def parents(children: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(children), F.lit(2))
        return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(children, i, 2), ""), 256))

    levels = F.aggregate(
        F.array_repeat(F.lit(0), F.col("height")),
        F.array(F.transform("slots", lambda s: s["node"])),
        lambda found, _: F.array_append(found, parents(F.element_at(found, -1))),
    )
    blocks = blocks.withColumn("height", height).withColumn("levels", levels)
    blocks = written(blocks.withColumn("top", F.element_at(F.element_at("levels", -1), 1)), "slot-arrays")

    # What is left of each tree is 2 ** LEVELS times smaller.
    above = blocks.select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("total") / (1 << LEVELS)).cast("long").alias("total"),
        F.col("top").alias("node"),
        F.lit(0).alias("row"),
    )
    if above.where("total > 1").take(1):
        above = proofs(above)
    else:
        nothing = F.array().cast("array<struct<digest:string,on_left:boolean>>")
        above = above.select("tree", "place", nothing.alias("proof"), F.col("node").alias("root"))
    above = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("rest"), "root")

    def siblings(slot: Column) -> Column:
        steps = [
            F.struct(
                F.get(F.get("levels", F.lit(n)), F.shiftright(slot, n).bitwiseXOR(F.lit(1))).alias("digest"),
                (F.shiftright(slot, n).bitwiseAND(F.lit(1)) == 1).alias("on_left"),
            )
            for n in range(LEVELS)
        ]
        return F.slice(F.array(*steps), F.lit(1), F.col("height"))

    proven = F.transform("slots", lambda s: F.struct(s.alias("leaf"), siblings(s["slot"]).alias("proof")))
    return (
        blocks.select("tree", "block", F.explode(proven).alias("found"))
        .join(above, ["tree", "block"])
        .select(
            "tree",
            (F.shiftleft("block", LEVELS) + F.col("found.leaf.slot")).alias("place"),
            "found.leaf.row",
            "found.leaf.node",
            F.concat("found.proof", "rest").alias("proof"),
            "root",
        )
    )


def build_manifest(docs: DataFrame, id_col: str, group_col: str, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``leaf`` (the digest
    of ``columns``), ``subroot`` (of its group), ``root`` (of the dataset) and
    ``proof``, the siblings that lead from the leaf to the root.

    Groups are ordered by name, null first; there should be few of them, as
    one task puts them in order. Within a group, rows ascend by their integer
    id, null ones first. Every two neighbours become one node, a last one
    alone too, until one is left. Other columns are not read. An empty table
    has an empty manifest.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct(F.lit(0))
    leaves = docs.select(
        group.alias("tree"), F.col(id_col).alias("id"), leaf_digest(*[F.col(c) for c in columns]).alias("node"), row.alias("row")
    )
    leaves = written(leaves, "leaves")
    within = written(proofs(placed(leaves)).drop("place"), "group-proofs")
    by_name = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("name")) - 1
    groups = within.groupBy("tree").agg(F.first("root").alias("node")).select(
        F.lit("").alias("tree"),
        F.col("tree").alias("name"),
        "node",
    )
    groups = groups.select(
        "tree",
        by_name.cast("long").alias("place"),
        F.count("*").over(Window.partitionBy(F.lit(0))).alias("total"),
        "node",
        F.col("name").alias("row"),
    )
    top = proofs(groups).select(F.col("row").alias("tree"), F.col("proof").alias("rest"), F.col("root").alias("whole"))
    kept = [F.col("row")[c].alias(c) for c in keep]
    return within.join(top, "tree").select(
        *kept,
        F.col("node").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("whole").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )


#: The columns of a document that its leaf covers.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The manifest of a table of documents, with a subtree per language."""
    return build_manifest(docs, "doc_id", "lang", DOCUMENT_COLUMNS, keep)


def verified(manifest: DataFrame, claimed_leaf: str) -> DataFrame:
    """``manifest`` with ``folded_root``, where the column ``claimed_leaf``
    leads with the row's proof, and ``verified``, whether that is the root."""
    root = folded(F.col(claimed_leaf), F.col("proof"))
    return manifest.withColumn("folded_root", root).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: s["digest"]), ""), 256)
