"""Pack documents into training sequences with a steady mix of sources.

Documents are dealt over the partitions by a hash, so each one sees every
source. There they wait in one queue per source, from which a deficit
round-robin fills windows of tokens: a source may send as many tokens as its
share of the mixture grants, and what it sends too much or too little carries
over to the next window, and through a small table of text sizes to the next
partition.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.storage import written

#: How the tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str):
    """The byte-level BPE of a ``tokenizers`` file, run by ``tiktoken``.

    Both give the same ids; this one is several times as fast.
    """
    import tiktoken
    from tokenizers import pre_tokenizers

    tokenizer = _tokenizer(tokenizer_file)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The file writes each byte as a printable character, in a fixed order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
        if token not in special
    }
    return tiktoken.Encoding(tokenizer_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: White space in a row that the faster library may fail to split.
_LONG_SPACE = 100_000


def token_ids(tokenizer_file: str, text: str) -> np.ndarray:
    """The text's ids, special tokens inside it included."""
    if len(text) >= _LONG_SPACE and max((len(m[0]) for m in re.finditer(r"\s+", text)), default=0) >= _LONG_SPACE:
        return np.array(_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, np.uint32)
    return _encoder(tokenizer_file).encode_to_numpy(text, allowed_special="all")


#: What a source gets that the mixture leaves out: it is sent after the others.
LEAST_SHARE = 1e-6


class SourceQueues:
    """Deficit round-robin over one queue of documents per source."""

    def __init__(self, window_tokens: int):
        self.window_tokens = window_tokens
        self.shares: dict = {}
        self.deficits: dict = {}
        self.queues: dict = {}
        self.waiting = 0

    def add(self, source, doc: tuple) -> None:
        self.queues.setdefault(source, deque()).append(doc)
        self.waiting += len(doc[1])

    def window(self) -> Iterator[tuple]:
        """The documents of the next window, or all that wait if fewer."""
        sent = 0
        while self.waiting and sent < self.window_tokens:
            busy = [s for s, queue in self.queues.items() if queue]
            share = {s: self.shares.setdefault(s, LEAST_SHARE) for s in busy}
            # Long documents leave deficits that take several grants to repay.
            owed = min(-self.deficits.get(s, 0.0) / share[s] for s in busy)
            grant = max(self.window_tokens - sent, owed + 1)
            for source in self.shares:
                self.deficits[source] = self.deficits.get(source, 0.0) + grant * self.shares[source]
            for source in busy:
                queue = self.queues[source]
                while queue and self.deficits[source] > 0 and sent < self.window_tokens:
                    doc = queue.popleft()
                    self.deficits[source] -= len(doc[1])
                    self.waiting -= len(doc[1])
                    sent += len(doc[1])
                    yield doc


class Sequences:
    """Cuts a stream of documents into sequences and describes the pieces."""

    FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")

    def __init__(self, length: int, first_id: int):
        self.length = length
        self.next_id = first_id
        self.open: deque = deque()  # pieces of the sequence being filled
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray, source) -> None:
        start = 0
        while start < len(ids):
            end = min(len(ids), start + self.length - self.filled)
            self.open.append((doc_id, start, ids[start:end], len(ids), source))
            self.filled += end - start
            start = end
            if self.filled == self.length:
                self._close(self.length)

    def finish(self) -> None:
        """Cut the rest at powers of two, which need no padding."""
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))

    def _close(self, length: int) -> None:
        offset = 0
        while offset < length:
            doc_id, start, ids, doc_tokens, source = self.open.popleft()
            if len(ids) > length - offset:
                cut = length - offset
                self.open.appendleft((doc_id, start + cut, ids[cut:], doc_tokens, source))
                ids = ids[:cut]
            crc = zlib.crc32(ids.tobytes())
            self.rows.append((doc_id, start, len(ids), crc, doc_tokens, self.next_id, offset, source))
            offset += len(ids)
        self.filled -= length
        self.next_id += 1

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(self.FIELDS)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )


def mixture(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per chunk and source: the source's ``share`` of the mixture, and the
    bytes by which it lags behind its part of the corpus over the chunks before.

    ``targets`` has ``source_key``, ``share`` and ``part``.
    """
    by_chunk = sizes.groupBy("chunk").agg(F.sum("size").alias("chunk_size"))
    before = Window.partitionBy("source_key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    lag = F.coalesce(F.sum(F.col("part") * F.col("chunk_size") - F.col("size")).over(before), F.lit(0.0))
    return (
        sizes.join(targets, "source_key")
        .join(by_chunk, "chunk")
        .select("chunk", "source_key", "share", lag.alias("lag"))
    )


def target_shares(sizes: DataFrame, shares: dict[str, float] | None) -> tuple[DataFrame, Column]:
    """``source_key``, ``share`` (of the mixture) and ``part`` (of the corpus)
    of every source, and how slowly the mixture uses its documents up."""
    spark = sizes.sparkSession
    total = float(sizes.agg(F.sum("size")).first()[0] or 1)
    by_source = sizes.groupBy("source_key").agg((F.sum("size") / total).alias("part"))
    if shares is None:
        return by_source.withColumn("share", F.col("part")), F.lit(1.0)
    asked = spark.createDataFrame([(s, v / sum(shares.values())) for s, v in shares.items()], "source string, share double")
    asked = asked.select(F.xxhash64("source").alias("source_key"), "share")
    targets = by_source.join(asked, "source_key", "left").fillna(0.0, ["share"])
    pace = F.lit(float(1 << 20))  # sources that nobody asked for come last
    for row in targets.where("share > 0").collect():  # one row for each entry of shares at most
        pace = F.when(F.col("source_key") == row.source_key, row.part / row.share).otherwise(pace)
    return targets, pace


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    end_id: int = 1,
    sequence_tokens: int = 2048,
    window_tokens: int = 1 << 17,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Pieces of documents and their places in sequences.

    A document is its token ids and ``end_id``; null texts count as empty.
    Every id lies in exactly one piece. Sequences hold ``sequence_tokens``
    ids; the last ones of a partition hold a smaller power of two. Each piece
    has ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``source``.

    ``shares`` says which part of the tokens each source should have. All
    windows of ``window_tokens`` keep to it, but for the length of the
    documents at their ends, until a source has no more documents; the others
    go on without it. By default the mixture is that of the whole corpus. Rows
    without a source form one of their own. Repeated rows and null ids are packed like any
    other; other columns are not read. The number of shuffle partitions
    decides the layout.
    """
    spark = docs.sparkSession
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    dealt = docs.select(
        F.pmod(key, F.lit(chunks)).cast("int").alias("chunk"),
        F.xxhash64(F.col(source_col)).alias("source_key"),
        (key / 2.0**64 + 0.5).alias("order"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        text.alias("text"),
    )
    sizes = dealt.groupBy("chunk", "source_key").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    # The mixture travels with the documents: its rows reach a chunk first.
    sizes = written(sizes, "mixture")
    targets, pace = target_shares(sizes, shares)
    rules = mixture(sizes, targets)
    # Scarce sources of a large share are read faster than plentiful ones.
    rows = dealt.withColumn("order", F.col("order") * pace).unionByName(rules, allowMissingColumns=True)
    rows = rows.repartitionById(chunks, F.col("chunk")).sortWithinPartitions(
        "chunk", F.col("share").isNull(), "order", "doc_id", "source_key"
    )

    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, source string"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues = SourceQueues(window_tokens)
        sequences, out = None, None
        lags: dict[int, float] = {}
        for batch in batches:
            chunk, keys, _, ids, sources, texts, shares, lag = (c.to_pylist() for c in batch.columns)
            if out is None:
                types = [batch.schema.field("doc_id").type] + [pa.int64()] * 6 + [pa.string()]
                out = pa.schema(list(zip(Sequences.FIELDS, types, strict=True)))
            if sequences is None and chunk:
                sequences = Sequences(sequence_tokens, chunk[0] << 40)
            first_doc = next((i for i, s in enumerate(shares) if s is None), len(shares))
            queues.shares.update({k: max(s, LEAST_SHARE) for k, s in zip(keys[:first_doc], shares[:first_doc], strict=True)})
            lags.update(zip(keys[:first_doc], lag[:first_doc], strict=True))
            for i in range(first_doc, len(texts)):
                tokens = token_ids(tokenizer_file, texts[i])
                if lags and len(tokens):
                    # Sizes are in bytes; this text has so many tokens for each.
                    rate = len(tokens) / len(texts[i].encode())
                    queues.deficits = {key: n * rate for key, n in lags.items()}
                    lags = {}
                queues.add(keys[i], (ids[i], np.append(tokens, end_id).astype("<u4"), sources[i]))
                if queues.waiting >= 4 * window_tokens:
                    for doc in queues.window():
                        sequences.add(*doc)
                    yield sequences.batch(out)
        while queues.waiting:
            for doc in queues.window():
                sequences.add(*doc)
            yield sequences.batch(out)
        if sequences is not None:
            sequences.finish()
            yield sequences.batch(out)

    return rows.mapInArrow(pack, schema)


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents of the folder in sequences of 2048 tokens.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"))
