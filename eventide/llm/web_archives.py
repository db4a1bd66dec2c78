"""Legacy ARC web archives as WARC archives.

An ARC file opens with a version block whose header names the version and
thereby the fields of every record's header line; the last field declares the
content's length. Each record becomes a WARC record with a synthesised id,
timestamp, type and digests. A payload that an earlier capture already holds
is stored once: later ones become revisit records that name it.

Files are read and written in tasks, one record at a time, by path and
through the file system that the path names. Only ids, digests and places are
shuffled, never contents.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import materialize
from eventide.session import scratch_path, ship_package

#: Fields of a record's header line, by the version that the file states.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


@dataclass
class Capture:
    """One record of a legacy archive."""

    fields: dict[str, str]
    offset: int
    content: bytes

    @property
    def head(self) -> bytes:
        """The HTTP header, if the content is an HTTP response."""
        end = self.content.find(b"\r\n\r\n")
        return self.content[: end + 4] if self.content.startswith(b"HTTP/") and end >= 0 else b""

    @property
    def payload(self) -> bytes:
        return self.content[len(self.head) :]

    @property
    def digest(self) -> str:
        return b32encode(sha1(self.payload).digest()).decode()

    def record_id(self, archive: str) -> str:
        """The same id on every run: made from the file's name and the place."""
        name = archive.rsplit("/", 1)[-1]
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{self.offset}')}>"


def read_arc(stream: BinaryIO) -> Iterator[Capture]:
    """The records of an ARC file of version 1 or 2, after its version block."""
    opening = stream.readline()
    if not opening:
        return
    described = stream.read(int(opening.split()[-1])).decode("latin-1")
    version = described.split(None, 1)[0]
    if not opening.startswith(b"filedesc://") or version not in ARC_FIELDS:
        raise ValueError(f"not an ARC file of a known version: {opening[:80]!r}")
    names, offset = ARC_FIELDS[version], len(opening) + len(described)
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if len(values) != len(names):
            raise ValueError(f"header line with {len(values)} fields at {start}: {line[:80]!r}")
        fields = dict(zip(names, values, strict=True))
        content = stream.read(int(fields["length"]))
        if len(content) != int(fields["length"]):
            raise ValueError(f"record at {start} ends before its declared length")
        offset += len(content)
        yield Capture(fields, start, content)


def _date(arc: str) -> str:
    """``YYYYMMDDhhmmss`` (or a beginning of it) as a WARC timestamp."""
    full = arc + "00000101000000"[len(arc) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def warc_record(capture: Capture, archive: str, refers_to: str | None = None) -> bytes:
    """The capture as a WARC record; with ``refers_to``, the id of the record
    that holds the same payload, as a revisit without payload."""
    kind = "revisit" if refers_to else "response" if capture.head else "resource"
    block = capture.head if refers_to else capture.content
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": capture.record_id(archive),
        "WARC-Date": _date(capture.fields["date"]),
        "WARC-Target-URI": capture.fields["url"],
        "WARC-IP-Address": capture.fields["ip"],
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Refers-To": refers_to,
        "Content-Type": "application/http;msgtype=response" if capture.head else capture.fields["content_type"],
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every WARC record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = _fields(stream)
        yield fields, stream.read(int(fields["content-length"]))


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def open_file(path: str, mode: str) -> BinaryIO:
    """Open a gzipped file on the file system that ``path`` names."""
    from pyarrow.fs import FileSystem

    system, place = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    if mode == "wb":
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        return system.open_output_stream(place, compression=None)
    return io.BufferedReader(gzip.GzipFile(fileobj=system.open_input_stream(place, compression=None)), 1 << 20)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "offset", "date", "record_id", "digest", "payload_bytes"]
    for batch in batches:
        for path in batch["path"]:
            with open_file(path, "rb") as stream:
                rows = [
                    (path, c.offset, c.fields["date"], c.record_id(path), c.digest, len(c.payload)) for c in read_arc(stream)
                ]
            yield pd.DataFrame(rows, columns=columns)


def _converter(folder: str):
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, revisits in zip(batch["path"], batch["revisits"], strict=True):
                same = {r["offset"]: r["refers_to"] for r in (revisits if revisits is not None else [])}
                name = re.sub(r"\.arc(\.gz)?$", "", path.rsplit("/", 1)[-1])
                # A task that is run again writes a file of its own.
                target, records = f"{folder}/{name}-{uuid.uuid4().hex[:8]}.warc.gz", 0
                with open_file(path, "rb") as stream, open_file(target, "wb") as out:
                    for capture in read_arc(stream):
                        out.write(gzip.compress(warc_record(capture, path, same.get(capture.offset)), 3))
                        records += 1
                yield pd.DataFrame({"path": [target], "records": [records]})

    return convert


def convert_archives(archives: DataFrame, folder: str, least_payload: int = 0) -> DataFrame:
    """Convert ARC files (column ``path``) to WARC files in ``folder``.

    Returns ``path`` and ``records`` of the files written; other files in the
    folder come from interrupted tasks. Of captures with equal payloads of at
    least ``least_payload`` bytes the earliest (then the smallest record id)
    keeps its payload and the others refer to it.
    """
    ship_package(archives.sparkSession)
    paths = archives.select("path").distinct()
    tasks = paths.sparkSession.sparkContext.defaultParallelism * 2
    index = materialize(
        paths.repartition(tasks).mapInPandas(
            _index, "path string, offset long, date string, record_id string, digest string, payload_bytes long"
        )
    )
    large = index.where(F.col("payload_bytes") >= least_payload)
    first = large.groupBy("digest").agg(F.min(F.struct("date", "record_id")).alias("first"), F.count("*").alias("n"))
    later = large.join(first.where("n > 1"), "digest").where("record_id <> first.record_id")
    revisits = later.groupBy("path").agg(  # at most one entry per record of a file
        F.collect_list(F.struct("offset", F.col("first.record_id").alias("refers_to"))).alias("revisits")
    )
    return materialize(
        paths.join(revisits, "path", "left").repartition(tasks).mapInPandas(_converter(folder), "path string, records long")
    )


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["record_id", "record_type", "uri", "date", "payload_digest", "payload_bytes", "refers_to", "http"]
    for batch in batches:
        for path in batch["path"]:
            rows = []
            with open_file(path, "rb") as stream:
                for fields, block in read_warc(stream):
                    http, payload = {}, len(block)
                    if fields["content-type"].startswith("application/http"):
                        body = io.BytesIO(block)
                        body.readline()
                        http = _fields(body)
                        payload = len(block) - body.tell()
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "revisit":
                        payload = int(http.get("content-length", 0))
                    elif b32encode(sha1(block[len(block) - payload :]).digest()).decode() != digest:
                        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                    rows.append(
                        (fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"])
                        + (digest, payload, fields.get("warc-refers-to"), http)
                    )
            yield pd.DataFrame(rows, columns=columns)


def archive_records(archives: DataFrame) -> DataFrame:
    """All records of WARC files (column ``path``) without their contents.
    Payloads are checked against their digests; a revisit has the length and
    digest of the payload it refers to. ``http`` has the response's header."""
    ship_package(archives.sparkSession)
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 2
    return archives.select("path").repartition(tasks).mapInPandas(
        _records,
        "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long, "
        "refers_to string, http map<string,string>",
    )


def archived_pages(archives: DataFrame) -> DataFrame:
    """Convert legacy archives of numbered pages (HTTP header ``X-Page-Id``)
    and list what the new archives hold: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``, the page whose
    record keeps the payload."""
    written = convert_archives(archives, scratch_path(archives.sparkSession, "warc"))
    records = materialize(archive_records(written).withColumn("page_id", F.col("http")["x-page-id"].cast("long")).drop("http"))
    named = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("_page"))
    return records.join(named, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("_page").alias("refers_to")
    )
