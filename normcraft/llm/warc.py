"""WARC archives with a two-level capture index.

Pages are written as WARC 1.1 records, each its own gzip member, into archive files in a
shared folder. A payload is stored once: of the pages that share it, the one with the
largest id holds the response, the others are revisit records that refer to it.

Every record has an index line: its URL with the host reversed, so that a domain and its
subdomains lie together, and the file, offset and length of the record. The lines are
sorted and packed into compressed blocks; a sparse directory keeps the first and last key
of each block. A lookup finds the blocks in the directory, bisects the lines of a block
and reads only the byte ranges of the records.

Defined cases: a null page is an empty payload, a null URL an empty key. Pages that
repeat the largest id of a payload are all responses. URLs are read back in URI form, with
spaces and letters beyond ASCII percent-encoded. Retried or duplicated tasks leave
archive files that no index line names. Only the id, URL and page are read.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normcraft.llm.expressions import ascii_lower
from normcraft.llm.storage import materialize, new_folder

ARCHIVE_BYTES = 64_000_000
BLOCK_LINES = 3000
READ_BYTES = 4_000_000
READ_TASK_BYTES = 8_000_000  # compressed records that one task reads back
# Repeated payloads are matched by broadcast up to this many, by shuffle beyond.
BROADCAST_PAYLOADS = 200_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Reversed host, then path and query: ``org,example,www)/a?b``."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://|#[\s\S]*$", "")
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(rest, r"^[^/?]*([\s\S]*)", 1))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record; a revisit when it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"<urn:page:{quote(str(page_id), safe='-')}>" if page_id is not None else f"<{uuid.uuid4().urn}>"
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]-._")))
    headers.append(("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{quote(str(refers_to), safe='-')}>"), ("WARC-Profile", REVISIT_PROFILE)]
    block = http + payload if refers_to is None else http
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in headers)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    def headers(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])

    head, rest = data.split(b"\r\n\r\n", 1)
    warc = headers(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, headers(http), payload


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark resolves it and Arrow names it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return re.sub("^s3[an]://", "s3://", full)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages and return the stored index lines, one per record."""
    from pyarrow import fs

    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha1(payload).alias("sha"))
    repeated = materialize(
        rows.groupBy("sha").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .filter("copies > 1").drop("copies"),
        "repeated-payloads",
    )
    matched = F.broadcast(repeated) if repeated.count() <= BROADCAST_PAYLOADS else repeated
    joined = rows.join(matched, "sha", "left").select(
        "page_id", "url", "html", url_key(F.col("url")).alias("key"),
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"),
    )
    folder = _qualified(spark, new_folder(spark, "archives"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("page_id", pages.schema[id_col].dataType),
        T.StructField("file", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("length", T.LongType()),
    ])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, at = None, "", 0
        for batch in batches:
            lines: list[tuple[int, int, str]] = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                body = record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(body) + packer.flush()
                out.write(member)
                lines.append((at, len(member), name))
                at += len(member)
                if at >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            offsets, lengths, names = zip(*lines) if lines else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), batch.column("page_id"), pa.array(names, pa.string()),
                pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64()),
            ], schema.names)
        if out is not None:
            out.close()

    lines = materialize(joined.mapInArrow(write, schema), "capture-lines")
    return lines.withColumn("file", F.concat(F.lit(folder + "/"), "file"))


def build_index(lines: DataFrame) -> DataFrame:
    """Sorted index lines in compressed blocks, with the key range of each block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            rest = zip(*(batch.column(c).to_pylist() for c in ("page_id", "file", "offset", "length")))
            text = ["\t".join([quote(k, safe="/:=&?,;@()-._"), *("" if v is None else quote(str(v), safe="/:-") for v in r)])
                    for k, r in zip(keys, rest)]
            for at in range(0, len(text), BLOCK_LINES):
                some = keys[at:at + BLOCK_LINES]
                packed = zlib.compress("\n".join(text[at:at + BLOCK_LINES]).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some[0]]), pa.array([some[-1]]), pa.array([packed])], ["first_key", "last_key", "block"]
                )

    ordered = lines.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return materialize(ordered.mapInArrow(pack, "first_key string, last_key string, block binary"), "capture-index")


_LINE = "key string, page_id string, file string, offset long, length long"


def _unpack(blocks: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Index lines of the blocks; of the wanted keys only, found by bisection."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block").to_pylist():
                rows = [line.split("\t") for line in zlib.decompress(block).decode().split("\n")]
                rows = [[unquote(r[0]), unquote(r[1]) if r[1] else None, unquote(r[2]), int(r[3]), int(r[4])] for r in rows]
                if wanted is not None:
                    keys = [r[0].encode() for r in rows]
                    spans = [(bisect.bisect_left(keys, k.encode()), bisect.bisect_right(keys, k.encode())) for k in wanted]
                    rows = [r for start, end in spans for r in rows[start:end]]
                if rows:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))
                    ], ["key", "page_id", "file", "offset", "length"])

    return blocks.select("block").mapInArrow(lines, _LINE)


def read_records(lines: DataFrame, with_payload: bool = False) -> DataFrame:
    """Range-read the records that the index lines name."""
    from pyarrow import fs

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"] + ["payload"] * with_payload
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()] + [pa.binary()] * with_payload
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string"

    def entry(data: bytes) -> tuple:
        warc, http, payload = parse_record(data)
        digest, refers_to = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc.get("WARC-Refers-To")
        if warc["WARC-Type"] == "response" and payload_digest(payload) != digest:
            raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
        page = warc["WARC-Record-ID"][1:-1]
        return (
            unquote(page.removeprefix("urn:page:")) if page.startswith("urn:page:") else None,
            int(http["Content-Length"]), digest, warc["WARC-Type"],
            unquote(refers_to[1:-1].removeprefix("urn:page:")) if refers_to else None,
            warc.get("WARC-Target-URI"),
            *[payload] * with_payload,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None

        def ranges() -> Iterator[tuple[str, list[tuple[int, int]]]]:
            """Neighbouring records of a file, in runs that are read at once."""
            for batch in batches:
                run, held = [], None
                for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                    if run and (file != held or offset != sum(run[-1]) or offset + length - run[0][0] > READ_BYTES):
                        yield held, run
                        run = []
                    held = file
                    run.append((offset, length))
                if run:
                    yield held, run

        for file, run in ranges():
            if file != opened:
                store, path = fs.FileSystem.from_uri(file)
                opened, source = file, store.open_input_file(path)
            data = source.read_at(sum(run[-1]) - run[0][0], run[0][0])
            rows = [entry(zlib.decompress(data[o - run[0][0]:o - run[0][0] + n], 31)) for o, n in run]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    tasks = (lines.agg(F.sum("length")).first()[0] or 0) // READ_TASK_BYTES + 1
    placed = lines.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.select("file", "offset", "length").mapInArrow(read, schema + ", payload binary" * with_payload)


def read_all(index: DataFrame) -> DataFrame:
    """Every archived record, by way of the index."""
    return read_records(_unpack(index))


def lookup(index: DataFrame, urls: list[str]) -> DataFrame:
    """Records of a few URLs, with their payloads."""
    spark = index.sparkSession
    keys = sorted({r["key"] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url")).alias("key")).collect()})
    inside = F.lit(False)
    for key in keys:
        inside = inside | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
    return read_records(_unpack(index.filter(inside), keys), with_payload=True)
