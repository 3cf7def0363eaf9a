"""Web archives: WARC records packaged in ZIP files, written and read in parallel.

Each task writes archives of its own: a ZIP file with the records (each one a
gzip member, so it can be read alone) and an index of their places, both
stored without further compression. Readers take the ZIP directory, the index
and then ranges of records; nothing is extracted. Files are opened through
pyarrow's file systems, so the folder may be local, or in a shared or object
store.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm import zip_reader
from lastmile.llm.tables import staged

READ_TASKS, STEP_BYTES = 10_000, 1 << 16
RECORDS = "archive/data.warc.gz"
INDEX = "indexes/ranges.txt"
LEAST_SHARED = 100
RANGE_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~", errors="replace"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    text = "WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n"
    return packer.compress(b"".join((text.encode(), http, payload, b"\r\n\r\n"))) + packer.flush()


def parse_record(record: bytes) -> dict:
    """Fields of an unpacked record; digest and length of a response come from its payload itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    revisit = fields["WARC-Type"] == "revisit"
    stated = int(http.decode().rpartition("Content-Length: ")[2])
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"][len("<urn:page:"):-1]) if revisit else None,
        "payload_bytes": stated if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
        else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _archive_writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            # The name is new for each attempt, so a task that runs again can't touch a finished file.
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            ranges, start, at = [], 0, 0
            with store.open_output_stream(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and at < ARCHIVE_BYTES:
                        at += records.write(warc_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                                        row["refers_to"], date))
                        if at - start >= RANGE_BYTES:
                            ranges.append(f"{start} {at}")
                            start = at
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join([*ranges, *([f"{start} {at}"] if at > start else [])]))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); return the archives' paths.

    A null ``html`` is an empty payload. Among pages with equal payloads of at
    least 100 bytes, the one with the smallest id is kept as a response, and
    the others' records refer to it. Rows that repeat that id are responses too.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(rows.join(shared, "digest", "left")
                  .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
                  .select("page_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(_archive_writer(folder, date), "path string"), "archives")


def next_member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at a place in ``data``, and where it ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("a record ends too early")
        piece = data[at:at + STEP_BYTES]
        parts.append(member.decompress(piece))
        at += len(piece) - len(member.unused_data)
    return b"".join(parts), at


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Read every record of the archives whose paths are in ``archives``, all in ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits), and if asked ``payload``, which is null for revisits.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_file(path) as file:
                def read(offset: int, length: int) -> bytes:
                    return file.read_at(length, offset)

                found = zip_reader.members(read, file.size())
                index = read(zip_reader.data_start(read, found[INDEX]), found[INDEX].size).decode()
                first = zip_reader.data_start(read, found[RECORDS])
            ranges = [[first + int(x) for x in line.split()] for line in index.splitlines()]
            yield pa.RecordBatch.from_pydict({"path": [path] * len(ranges), "start": [r[0] for r in ranges],
                                              "end": [r[1] for r in ranges]})

    schema = FIELDS + (", payload binary" if with_payload else "")
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(field.split()[0], types[field.split()[1]]) for field in schema.split(", ")])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(part["path"]) as file:
                data = file.read_at(part["end"] - part["start"], part["start"])
            records, at = [], 0
            while at < len(data):
                content, at = next_member(data, at)
                record = parse_record(content)
                records.append({name: record[name] for name in names})
            yield pa.RecordBatch.from_pylist(records, schema=arrow)

    ranges = staged(archives.mapInArrow(locate, "path string, start long, end long"), "archive_ranges")
    return ranges.repartition(max(1, min(ranges.count(), READ_TASKS)), "path", "start").mapInArrow(load, schema)
