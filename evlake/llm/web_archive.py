"""WARC archives of web pages: written with an index, read back by byte ranges.

Each task writes one archive of separately compressed records and returns an index row for
each: archive, offset, length, URL and digest. Selected records are then read in order of
archive and offset, neighbours in one go, and checked against their digests. A payload that
an earlier page has is stored once; the later pages' records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlake.llm.joins import small_or_shuffled
from evlake.session import arrow_uri, checkpoint_dir, fresh_work_dir

#: Records of one archive are read together if no more than GAP bytes lie between them.
GAP_BYTES = 64_000
MOST_READ_BYTES = 8_000_000
#: Compressed bytes that one task reads; a small archive is shared by all cores all the same.
TASK_BYTES = 64_000_000
LEAST_TASK_BYTES = 500_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset bigint, length bigint, url string, digest string"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(key: str, url: str, payload: bytes, digest: str, first_key: str | None) -> bytes:
    """One WARC record; a revisit if ``first_key`` names the page that has the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + (
        f"Content-Length: {len(payload)}\r\n\r\n".encode()
    )
    block = http if first_key else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first_key else 'response'}",
        f"WARC-Record-ID: <urn:page:{key}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first_key:
        head += [f"WARC-Refers-To: <urn:page:{first_key}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC header fields, HTTP header and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every attempt writes a file of its own; only a finished one's rows reach the index.
        system, path = fs.FileSystem.from_uri(
            arrow_uri(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
        )
        out, offset = None, 0
        for batch in batches:
            rows = []
            for lo in range(0, len(batch), 100):
                for row in batch.slice(lo, 100).to_pylist():
                    payload = (row["html"] or "").encode()
                    digest, first = sha1_base32(payload), row["first_id"]
                    revisit = first is not None and first != row["id"] and row["revisits"]
                    key = "" if row["id"] is None else str(row["id"])
                    record = _gzip(warc_record(
                        key, row["url"] or "", payload, digest, str(first) if revisit else None
                    ))
                    out = out or system.open_output_stream(path, compression=None)
                    out.write(record)
                    rows.append((path, offset, len(record), row["url"], digest))
                    offset += len(record)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["archive", "offset", "length", "url", "digest"],
            )
        if out:
            out.close()

    return write


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
    html_col: str = "html", least_bytes: int = 0,
) -> DataFrame:
    """Write a WARC record for each page under ``folder`` and return their index.

    ``folder`` must be shared by all executors. Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id gets the response record and the
    others revisit it; pages without an id can't be referred to, so their payloads are always
    stored. Null html is an empty payload. Rows that repeat an id and payload all get
    response records. Other columns are ignored. The index is checkpointed: one row per page
    with ``archive`` (path), ``offset``, ``length``, ``url`` and ``digest``.
    """
    checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
        F.coalesce(f"`{html_col}`", F.lit("")).alias("html"),
    ).withColumn("sha", F.sha2(F.col("html"), 256))
    repeated = rows.groupBy("sha").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")
    ).where("n > 1 and first_id is not null").select("sha", "first_id").checkpoint()
    joined = rows.join(small_or_shuffled(repeated, 200_000), "sha", "left").select(
        "id", "url", "html", "first_id",
        (F.col("id").isNotNull() & (F.octet_length("html") >= least_bytes)).alias("revisits"),
    )
    system, path = fs.FileSystem.from_uri(arrow_uri(folder))
    system.create_dir(path)
    return joined.mapInArrow(_write(folder), _INDEX).checkpoint()


def restore(record: bytes, url: str | None, digest: str) -> tuple:
    """A compressed record as a row of ``read_archives``, after comparing it with its index entry.

    The payload of a response must have the length that its header names and the digest that
    header and index name. Of a damaged record only the index entry's URL is returned.
    """
    try:
        fields, http, payload = parse_record(zlib.decompress(record, 31))
        size, response = int(http.rpartition(b": ")[2]), fields["WARC-Type"] == "response"
        whole = fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        if response:
            whole = whole and len(payload) == size and sha1_base32(payload) == digest
        key, first = (
            fields.get(f, "").removeprefix("<urn:page:").removesuffix(">") or None
            for f in ("WARC-Record-ID", "WARC-Refers-To")
        )
        found = (
            key, fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], first,
            payload.decode() if response else None, True,
        )
    except (zlib.error, ValueError, KeyError):
        whole = False
    return found if whole else (None, url, *[None] * 5, False)


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ranges(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, list[dict]]]:
        """Neighbouring records of an archive as one range each."""
        path, start, stop, parts = None, 0, 0, []
        for row in batch.to_pylist():
            offset, end = row["offset"], row["offset"] + row["length"]
            near = row["archive"] == path and 0 <= offset - stop <= GAP_BYTES
            if not near or end - start > MOST_READ_BYTES:
                if parts:
                    yield path, start, stop, parts
                path, start, parts = row["archive"], offset, []
            parts.append(row)
            stop = end
        if parts:
            yield path, start, stop, parts

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for path, start, stop, parts in ranges(batch):
                with system.open_input_file(path) as archive:
                    data = archive.read_at(stop - start, start)
                rows = [
                    restore(data[p["offset"] - start : p["offset"] - start + p["length"]], p["url"], p["digest"])
                    for p in parts
                ]
                kinds = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4, pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["key", "url", "bytes", "digest", "type", "first", "html", "intact"],
                )

    return read


def read_archives(index: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """The records that the index rows point to, read by coalesced byte ranges.

    Filter the index to read only some records; the work is split by their stored bytes. Returns
    ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    ``html``, which is null for revisits, and ``intact``. A damaged record still gives a row:
    there ``intact`` is false and all but ``url`` is null.
    """
    stored = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + max(stored // TASK_BYTES, min(stored // LEAST_TASK_BYTES, cores - 1))
    ordered = index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    found = ordered.select("archive", "offset", "length", "url", "digest").mapInArrow(
        _read(folder),
        "key string, url string, bytes bigint, digest string, type string, first string,"
        " html string, intact boolean",
    )
    return found.select(
        F.col("key").cast(id_type).alias("page_id"), "url", F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("first").cast(id_type).alias("refers_to"), "html", "intact",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back; one row per page."""
    folder = fresh_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )
