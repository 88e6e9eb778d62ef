"""Write web pages to WARC archives that can be read from any record, and read them back.

An archive is a series of independent Zstandard frames, each with some
records, and a table of the frames' sizes at the end, in the seekable format:
a skippable frame that other readers pass over.  An index names for each page
the archive, the frame and the place inside the unpacked frame, so that one
record costs one short read.

A page whose payload was stored before is written as a revisit: a record
without payload that refers to the one which has it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.columns import hinted
from demandkit.llm.lineage import materialise

FRAME_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of a skippable frame and of a seek table
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, archive string, frame int, place long"
RECORD = "page_id long, record_type string, refers_to long, payload_digest string, payload binary"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, a response or a revisit."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = HTTP + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class _Archive:
    """An archive that is being written, under a name that no other attempt uses."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        where, path = fs.FileSystem.from_uri(self.path)
        where.create_dir(path.rsplit("/", 1)[0])
        self.file = where.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor()
        self.frames: list[tuple[int, int]] = []
        self.held = bytearray()
        self.size = 0

    def add(self, raw: bytes) -> tuple[int, int]:
        """Frame and place of the record."""
        at = len(self.frames), len(self.held)
        self.held += raw
        if len(self.held) >= FRAME_BYTES:
            self._frame()
        return at

    def _frame(self) -> None:
        packed = self.packer.compress(bytes(self.held))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.held)))
        self.size += len(packed)
        self.held.clear()

    def close(self) -> None:
        if self.held:
            self._frame()
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                archive = archive or _Archive(folder)
                out.append((row[0], archive.path, *archive.add(record(*row[:2], row[2].encode(), *row[3:], date))))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
            if out:
                kinds = pa.int64(), pa.string(), pa.int32(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["page_id", "archive", "frame", "place"])
        if archive:
            archive.close()

    return write


def write_archives(pages: DataFrame, folder: str, least_shared: int = 100) -> DataFrame:
    """Write every page to archives under ``folder`` and return their index.

    Reads page_id, url and html; null html is an empty payload.  Of pages with
    equal payloads of at least ``least_shared`` bytes, the one with the
    smallest id is stored and the others refer to it.  Repeated rows get a
    record each, and pages without an id are always stored.  ``folder`` is an
    address on storage that all executors reach.  The index is computed once;
    it names only complete archives, and files that a lost task left behind
    are in none of its rows.
    """
    ship_with_tasks()
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    digests = materialise(rows.filter(F.octet_length("html") >= least_shared).select("page_id", "digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = hinted(materialise(
        digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()),
        500_000)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialise(
        rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
        .mapInArrow(_writer(folder, date), INDEX))


def frame_table(file) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of each frame of an open archive."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    table, start = [], 0
    for packed, unpacked in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count)):
        table.append((start, packed, unpacked))
        start += packed
    return table


def parse_record(frame: bytes, place: int) -> dict:
    """The record that starts at ``place`` of an unpacked frame."""
    head_end = frame.index(b"\r\n\r\n", place)
    head = dict(line.split(": ", 1) for line in frame[place:head_end].decode().split("\r\n")[1:])
    block = frame[head_end + 4:head_end + 4 + int(head["Content-Length"])]
    page = lambda name: head.get(name, "")[len("<urn:page:"):-1]
    number = lambda name: int(page(name)) if page(name) else None
    return {"page_id": number("WARC-Record-ID"), "record_type": head["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": head["WARC-Payload-Digest"].split(":")[1],
            "payload": block[len(HTTP):] if head["WARC-Type"] == "response" else None}


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        opened = None
        for archive, frame, places in zip(*(column.to_pylist() for column in batch.columns)):
            if archive != opened:
                where, path = fs.FileSystem.from_uri(archive)
                file, opened = where.open_input_file(path), archive
                table = frame_table(file)
            start, packed, unpacked = table[frame]
            raw = zstandard.ZstdDecompressor().decompress(file.read_at(packed, start), max_output_size=unpacked)
            yield pa.RecordBatch.from_pylist([parse_record(raw, place) for place in places], schema=schema)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index, or a part of one, names; each frame is read once."""
    ship_with_tasks()
    frames = index.groupBy("archive", "frame").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return frames.mapInArrow(_reader, RECORD)


def archived_payloads(index: DataFrame) -> DataFrame:
    """Size and digest of every archived page's whole payload, for revisits from the record they refer to."""
    records = materialise(read_archives(index).select(
        "page_id", "record_type", "refers_to", F.col("payload_digest").alias("named"),
        F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest")))
    stored = records.filter("record_type = 'response'").select(
        F.col("page_id").alias("stored_id"), F.col("digest").alias("stored_digest"), F.col("size").alias("stored_size"),
    ).distinct()
    source = (F.coalesce("refers_to", "page_id") == F.col("stored_id")) & (F.col("named") == F.col("stored_digest"))
    return records.join(stored, source, "left").select(
        "page_id", F.coalesce("size", "stored_size").alias("payload_bytes"),
        F.coalesce("digest", "stored_digest").alias("payload_digest"), "record_type", "refers_to")
