"""WARC archives as seekable Zstandard bundles, written and read by Spark tasks.

Records are grouped into frames that decompress on their own. A bundle ends
with a seek table of its frames, in a frame that plain Zstandard readers skip,
and an index maps each record to its bundle, frame and place in the frame; so
one record can be read without reading the rest of its bundle.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimekit.llm.storage import shared_folder, stored

FRAME_BYTES = 1 << 20  # records of a frame before compression
BUNDLE_BYTES = 1 << 30  # of a bundle after compression
LEAST_REPEAT = 1000  # shortest payload that is stored once for equal pages
INDEX = "page_id long, bundle string, frame int, offset long, length long"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` without the payload where ``refers_to`` names its response.

    A page without an id gets a random record id.
    """
    repeat = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if repeat else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else name
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if repeat else 'response'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if repeat:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, ids, digest, payload and its full length of one record."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)

    def number(name: str) -> int | None:
        value = fields.get(name, "")
        return int(value.removeprefix("<urn:page:").rstrip(">")) if value.startswith("<urn:page:") else None

    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"], "payload": payload,
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
    }


def _file_system(name: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Spark writes it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/(?!/)", "file:///", name)))


class BundleWriter:
    """One bundle: records go into frames, the seek table follows at the end."""

    def __init__(self, folder: str):
        # A new name for every attempt: a task that is run again never meets
        # the file of the one that was lost, and only the index names bundles.
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _file_system(self.name)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.file = system.open_output_stream(path, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.pending, self.size, self.written = [], 0, 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        """Where the record is: bundle, frame, offset in the frame and length."""
        place = (self.name, len(self.frames), self.size, len(data))
        self.pending.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.pending:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.pending))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.pending, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries)
        self.file.write(struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.file.close()


class BundleReader:
    """Random access to a bundle; the frame read last is kept."""

    def __init__(self, name: str):
        system, path = _file_system(name)
        self.file = system.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        entries = list(struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)))
        self.places, at = [], 0
        for packed, full in entries:
            self.places.append((at, packed, full))
            at += packed
        self.frame, self.data = -1, b""

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self.frame:
            at, packed, full = self.places[frame]
            self.data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
            self.frame = frame
        return self.data[offset : offset + length]


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` into bundles under ``folder``; returns their stored index.

    The payload is the page in UTF-8; a null page is empty. Of pages with equal
    payloads of at least ``LEAST_REPEAT`` bytes the one with the largest page_id
    is a response and the others revisit it; rows that share this id are all
    responses. A page without an id revisits like any other; where no equal page has
    an id, all are responses. A null URL becomes the record's id. ``folder`` must be
    one that all executors share. Other columns play no part.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")}
    )
    repeats = stored(
        rows.filter(F.col("size") >= LEAST_REPEAT).groupBy("digest", "size")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"), F.count_if(F.col("page_id").isNull()).alias("unnamed"))
        .filter("response <> least or unnamed > 0").select("digest", "size", "response"),
        "repeats",
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for frame in frames:
            places = []
            for page in frame.itertuples(index=False):
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(folder)
                places.append((page.page_id and int(page.page_id), *bundle.add(record(
                    page.page_id, page.url, page.html.encode("utf-8", "surrogatepass"), page.digest, page.refers_to, date
                ))))
            yield pd.DataFrame(places, columns=["page_id", "bundle", "frame", "offset", "length"], dtype=object).astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    # Ids travel as text, since pandas would turn a column with nulls into doubles.
    response = F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response"))
    marked = rows.join(repeats, ["digest", "size"], "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", response.cast("string").alias("refers_to")
    )
    return stored(marked.mapInPandas(write, INDEX), "index")


def read_archive(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read from their bundles.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, also for
    revisits, which hold none themselves. A payload that does not match its
    record's length or digest is an error.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, name = None, None
        for frame in frames:
            found = []
            for place in frame.itertuples(index=False):
                if place.bundle != name:
                    bundle, name = BundleReader(place.bundle), place.bundle
                one = parse_record(bundle.record(place.frame, place.offset, place.length))
                payload = one.pop("payload")
                if one["record_type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (
                    one["payload_bytes"], one["payload_digest"]
                ):
                    raise ValueError(f"record {one['page_id']} in {name} is damaged")
                found.append(one)
            yield pd.DataFrame(found, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"}) if found else frame.iloc[:0].reindex(
                columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            )

    return index.mapInPandas(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_folder(spark: SparkSession) -> str:
    """A new folder for bundles under the shared checkpoint folder, named with its file system.

    Bundles are written without Spark's own writers, which alone know the cluster's default file system.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(shared_folder(spark, "warc"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
