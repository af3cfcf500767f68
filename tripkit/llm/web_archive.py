"""Write pages as web archives (WARC) and index their captures.

Each record is compressed on its own, so it can be read by its offset. Spark's
text writer stores the records, so a lost task leaves no broken archive. Reading
back, each archive gives a locally sorted run of captures; a tournament tree
merges the runs of every key range into capture histories that are ordered over
the whole index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.storage import written
from tripkit.workspace import run_dir

EOL = "\r\n"
#: The empty lines that end a record, compressed: they separate the records.
END_OF_RECORD = gzip.compress((EOL + EOL).encode(), mtime=0)
_HTTP = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexed = F.sha1(payload)
    # Five hexadecimal digits are four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), digits, letters)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(EOL))


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per row of ``pages`` as WARC files in ``path``. The files
    hold gzip data, whatever their names end in, with a member for each record.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and holds the payload; the others
    revisit it. Rows that repeat this id are responses too. Rows without an id
    come last; if none of the equal ones has an id, all are responses. Null
    pages have an empty payload, null URLs an empty one. All records carry the
    date ``captured_at``, by default now.
    """
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit(""))
    records = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\r\n]", "%0A").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    copies = (
        records.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL")
        .select("digest", "first_id")
    )
    records = records.join(written(copies, "repeated-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit(_HTTP), F.octet_length("payload").cast("string"), F.lit(EOL + EOL))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    refers = F.concat(
        _header("WARC-Refers-To", _page_uri(F.col("first_id"))), _header("WARC-Profile", F.lit(_PROFILE))
    )
    record = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _page_uri(F.col("id"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, refers).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(EOL),
        F.col("block"),
    )
    (
        records.withColumn("block", block)
        .select(record.alias("value"))
        .mapInArrow(_compressed, "value binary")
        .select(F.col("value").cast("string"))  # keeps the bytes
        .write.option("lineSep", END_OF_RECORD.decode("latin-1"))
        .option("encoding", "ISO-8859-1")  # of the separator
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [gzip.compress(record.as_buffer(), 6, mtime=0) for record in batch["value"]]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])


def _member(archive: io.BufferedIOBase, offset: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``offset``, and where the next starts."""
    archive.seek(offset)
    member, parts = zlib.decompressobj(wbits=31), []
    while not member.eof and (chunk := archive.read(16_384)):
        parts.append(member.decompress(chunk))
        offset += len(chunk)
    if parts and not member.eof:
        raise ValueError("archive ends within a record")
    return b"".join(parts), offset - len(member.unused_data)


def _parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split(EOL)[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if len(block) != int(headers["content-length"]):
        raise ValueError(f"record {headers['warc-record-id']} has a wrong length")
    return headers, block


def read_record(archive: io.BufferedIOBase, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of the record at ``offset``,
    without reading the records before it."""
    return _parsed(_member(archive, offset)[0])


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an archive."""
    offset = 0
    while (member := _member(archive, offset))[1] > offset:
        record, end = member
        if record.strip():
            yield offset, *_parsed(record)
        offset = end


#: Stands for a missing page id while captures are sorted: the smallest long.
NO_PAGE = -(2**63)


def url_key(url: str) -> str:
    """Sort key that keeps a domain's pages together: ``com,example)/path``."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _capture(offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    kind = headers["warc-type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
    page, first = (
        int(uri[len("<urn:page:") : -1] or NO_PAGE) if uri else NO_PAGE
        for uri in (headers["warc-record-id"], headers.get("warc-refers-to"))
    )
    key = url_key(headers["warc-target-uri"])
    return key, headers["warc-date"], page, size, digest, kind, first, offset


CAPTURE = (
    "url_key string, captured_at string, page long, payload_bytes long, payload_digest string, "
    "record_type string, first_page long, record_offset long, archive string, position long"
)


def _arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )


_TYPES = {"string": pa.string(), "long": pa.int64()}
_SCHEMA = pa.schema([(n, _TYPES[t]) for n, t in (f.split() for f in CAPTURE.split(", "))])


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            name = path.as_py().rpartition("/")[2]
            run = sorted(_capture(*record) for record in read_records(pa.BufferReader(content.as_buffer())))
            yield _arrow([(*capture, name, i) for i, capture in enumerate(run)], _SCHEMA)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one leaf's path."""
    rest = [iter(run) for run in runs]
    k = len(rest)
    heads = [next(run, None) for run in rest]

    def first(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    top = winners[1] if k else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = next(rest[top], None)
        node = (top + k) // 2
        while node:
            if first(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def _captures(parts: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, a few at a time."""
    for part in parts:
        for start in range(0, part.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in part.slice(start, 256).columns), strict=True)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[pa.RecordBatch]] = {}
    for batch in batches:
        for name in batch["archive"].dictionary_encode().dictionary.to_pylist():
            runs.setdefault(name, []).append(batch.filter(pc.equal(batch["archive"], name)))
    out = []
    for row in merge_runs(map(_captures, runs.values())):
        out.append(row)
        if len(out) == 10_000:
            yield _arrow(out, _SCHEMA)
            out = []
    yield _arrow(out, _SCHEMA)


def index_archives(spark: SparkSession, path: str, range_size: int = 250_000) -> DataFrame:
    """The captures of all archives in ``path``, ordered by URL key, date and
    page id over the whole result. :func:`read_record` reads a capture at its
    ``record_offset``.

    Each task merges a key range of about ``range_size`` captures, however many
    there are. Ranges also split by date and page, so a URL with very many
    captures spreads over several tasks. Payloads are checked against their
    digests.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(archives.mapInArrow(_sorted_runs, CAPTURE), "sorted-runs")
    n_ranges = max(1, math.ceil(runs.count() / range_size))
    ranges = runs.repartitionByRange(n_ranges, "url_key", "captured_at", "page", "record_offset", "archive")
    merged = ranges.sortWithinPartitions("archive", "position").mapInArrow(_merged, CAPTURE)
    page, first = (F.nullif(F.col(c), F.lit(NO_PAGE)) for c in ("page", "first_page"))
    return merged.select(
        page.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        first.alias("refers_to"),
        "url_key",
        "captured_at",
        "archive",
        "record_offset",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of the folder and return the index of the archives."""
    path = run_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return index_archives(spark, path)
