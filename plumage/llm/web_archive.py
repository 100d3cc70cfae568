"""Web pages in WARC records, kept in ZIP-packaged archives and read by range.

An archive is a ZIP file with two stored members: the WARC file, each record
compressed on its own, and an index of the records.  A reader takes the place of
both from the ZIP directory, and then reads single records.  A payload that an
earlier page has already is written once; the others revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.files import file_system, new_folder
from plumage.llm.zip_archive import members
from plumage.sources.tables import read_table

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
MIN_SHARED_BYTES = 100
RECORD_ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION = 3


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None = None) -> bytes:
    """A WARC record.  Revisits hold the HTTP headers of the page without its payload.

    A page without id gets a record id of another kind, which names no page.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn if page_id is None else f'{RECORD_ID}{page_id}'}>",
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """What a record says of its page; the digest of a payload that is there is computed anew."""
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"]
    size = int(_fields(http)["Content-Length"])
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"record {warc['WARC-Record-ID']} is damaged")
    number = {name: int(warc[name][1 + len(RECORD_ID):-1]) for name in ("WARC-Record-ID", "WARC-Refers-To")
              if warc.get(name, "").startswith(f"<{RECORD_ID}")}
    return {"page_id": number.get("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": number.get("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page; returns ``path`` and ``records`` of the archives.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` holds it and the others revisit it.  Pages without ``page_id`` and
    repeated rows of that smallest page hold theirs too.  Null pages count as empty.
    Archives have names of their own, and only those of successful tasks are
    listed, so tasks can be repeated.  An empty table gives no archive.
    """
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = hashed.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    placed = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        path, index, offset = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        system, inner = file_system(path)
        with system.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for row in (r for part in ((first,), rows) for r in part):
                    data = gzip.compress(record(**row), COMPRESSION, mtime=0)
                    warc.write(data)
                    index.append(json.dumps({"page_id": row["page_id"], "offset": offset, "length": len(data)}))
                    offset += len(data)
            archive.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    placed.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of every record.

    Size and digest are those of the whole payload, also for revisits.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, inner = file_system(path)
            with system.open_input_file(inner) as file:
                found = members(file)
                start = found[WARC_MEMBER].start
                index = [json.loads(x) for x in file.read_at(found[INDEX_MEMBER].size, found[INDEX_MEMBER].start).splitlines()]
                for at in range(0, len(index), 1000):
                    records = [parse_record(gzip.decompress(file.read_at(x["length"], start + x["offset"])))
                               for x in index[at:at + 1000]]
                    yield pa.RecordBatch.from_pylist(records, pa.schema([
                        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())]))

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages and list the records as read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "archives")))
