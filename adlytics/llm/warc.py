"""WARC archives: writing with an index, and reading chosen records by byte ranges.

Each task writes one archive of separately compressed records and passes on an
index row for each record: file, offset, length, URL and digest. Only files
that the index names count, so those of failed or repeated tasks do no harm.
Readers sort the chosen index rows by file and offset and fetch neighbouring
records with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tables import stored
from adlytics.session import fresh_path

REVISIT_BYTES = 1000
# Records that lie closer are read together, up to this many bytes at a time.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# An index is small beside its records, so tasks are dealt by the bytes they will read.
TASK_BYTES = 32 << 20

INDEX_SCHEMA = "page_id bigint, url string, file string, offset bigint, length bigint, payload_digest string, record_type string"


def record_id(page_id: int) -> str:
    """The record id of a page; the same page always gets the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _clean(value: str) -> str:
    """A header value on one line."""
    return "".join(" " if ord(c) < 32 or ord(c) == 127 else c for c in value).strip()


def make_record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record: an HTTP response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_clean(url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {page_id}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"X-Refers-To-Page: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def parse_record(data: bytes) -> dict:
    """The fields of one record and, for a response, its payload."""
    warc, rest = _headers(data)
    http, payload = _headers(rest[: int(warc["content-length"])])
    response = warc["warc-type"] == "response"
    return {
        "page_id": int(warc["x-page-id"]),
        "url": warc["warc-target-uri"],
        "record_type": warc["warc-type"],
        "payload_bytes": int(http["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "refers_to": int(warc["x-refers-to-page"]) if "x-refers-to-page" in warc else None,
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page below ``folder`` and return the index, which is stored there too.

    The payload is the page's text in UTF-8, empty for null. Of pages with equal
    payloads of at least 1000 bytes, the one with the largest id is a response
    and the others revisit it. Page ids must be unique and not null; a null URL
    is written as an empty one.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    digests = rows.select("page_id", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("digest"))
    digests = stored(digests, "payload-digests")
    last = digests.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size").agg(F.max("page_id").alias("last"))
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to")
    planned = digests.join(last, ["digest", "size"], "left").select("page_id", "size", "digest", refers)
    rows = rows.join(planned, "page_id").withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    files, root = fs.FileSystem.from_uri(_uri(folder))
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(_uri(folder))
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for row in (x for k in range(0, len(batch), 100) for x in batch.slice(k, 100).to_pylist()):
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                record = make_record(row["page_id"], row["url"], row["payload"], row["size"], row["digest"], row["refers_to"])
                data = gzip.compress(record, compresslevel=6, mtime=0)
                out.write(data)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["page_id"], row["url"], name, at, len(data), row["digest"], kind))
                at += len(data)
            if index:
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                names = ["page_id", "url", "file", "offset", "length", "payload_digest", "record_type"]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index, strict=True), types, strict=True)], names)
        if out:
            out.close()

    path = f"{folder}/index.parquet"
    rows.select("page_id", "url", "payload", "size", "digest", "refers_to").mapInArrow(run, INDEX_SCHEMA).write.parquet(path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def _uri(folder: str) -> str:
    """The folder as a URI, with the ``file:/x`` form that Spark prints made complete."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        return "file://" + folder.removeprefix("file:")
    return folder


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name: ``page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``.

    For responses, size and digest are taken from the payload as it was read.
    """

    def fetch(store: fs.FileSystem, path: str, group: list[tuple[str, int, int]]) -> Iterator[dict]:
        name, start, _ = group[0]
        with store.open_input_file(f"{path}/{name}") as source:
            data = source.read_at(group[-1][1] + group[-1][2] - start, start)
        for _, offset, length in group:
            record = parse_record(gzip.decompress(data[offset - start : offset - start + length]))
            if record["payload"] is not None:
                record |= {"payload_bytes": len(record["payload"]), "payload_digest": hashlib.sha1(record["payload"]).hexdigest()}
            yield record

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(_uri(folder))
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            group: list[tuple[str, int, int]] = []
            for row in [*zip(*(batch.column(x).to_pylist() for x in ("file", "offset", "length")), strict=True), None]:
                if group and (row is None or row[0] != group[0][0] or row[1] > group[-1][1] + group[-1][2] + GAP_BYTES or row[1] + row[2] - group[0][1] > READ_BYTES):
                    yield pa.RecordBatch.from_pylist(list(fetch(store, path, group)), schema=schema)
                    group = []
                group += [row] if row else []

    size = index.agg(F.sum("length")).first()[0] or 0
    ranges = index.select("file", "offset", "length").repartitionByRange(size // TASK_BYTES + 1, "file", "offset")
    ranges = ranges.sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(run, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")


def archived_pages_at(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table below ``root`` in the cluster's shared folder and read every record back."""
    folder = fresh_path(spark, "archive")
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
