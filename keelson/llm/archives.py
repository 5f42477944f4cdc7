"""Web archives as seekable Zstandard bundles.

Pages become WARC records.  Records are grouped into frames that decompress
independently, and each bundle ends with a *seek table*, a skippable frame that
lists the compressed and plain size of every frame.  Ordinary Zstandard tools
still read such a file from front to back.  An index table maps every record
to its bundle, its frame and its offset within the plain frame, so one record
is read by decompressing one frame.

Equal payloads are stored once: the record of the smallest page id carries the
payload and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace, read_table

# Plain bytes after which a frame is closed, and a payload's least size to be stored once.
FRAME_BYTES = 1 << 20
REVISIT_FROM_BYTES = 100
# Plain bytes after which a task starts its next bundle.
BUNDLE_BYTES = 1 << 30

# Magic numbers of the seekable format: its skippable frame and its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX_COLUMNS = ("bundle string, frame int, frame_start long, frame_bytes long, record_start long, record_bytes long")


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for ``(compressed, plain)`` sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def read_seek_table(source) -> list[tuple[int, int]]:
    """``(start, compressed size)`` of every frame of an open bundle."""
    size = source.seek(0, 2)
    source.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    source.seek(size - 9 - 8 * n)
    sizes = [a for a, _ in struct.iter_unpack("<II", source.read(8 * n))]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes, strict=False))


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    block = _HTTP + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.insert(4, "WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


class _Bundle:
    """One bundle file being written, frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, name = fs.FileSystem.from_uri(self.path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(name, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.start = self.plain = self.frame_size = 0
        self.records: list[bytes] = []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, start and size of the record; its frame is written later."""
        at = self.frame_size
        self.frame_size += len(record)
        self.records.append(record)
        return self.path, len(self.frames), at, len(record)

    def close_frame(self) -> tuple[int, int]:
        plain = b"".join(self.records)
        packed = zstandard.ZstdCompressor(level=3).compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain)))
        where = self.start, len(packed)
        self.start += len(packed)
        self.plain += len(plain)
        self.records, self.frame_size = [], 0
        return where

    def close(self) -> None:
        self.out.write(seek_table(self.frames))
        self.out.close()


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, waiting = None, []

        def close_frame() -> pa.RecordBatch:
            start, size = bundle.close_frame()
            rows = [(*r[:3], start, size, *r[3:]) for r in waiting]
            waiting.clear()
            kinds = pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["record_id", "bundle", "frame", "frame_start", "frame_bytes", "record_start", "record_bytes"])

        for batch in batches:
            for record_id, url, payload, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                bundle = bundle or _Bundle(folder)
                waiting.append((record_id, *bundle.add(warc_record(record_id, url, payload, digest, refers_to))))
                if bundle.frame_size >= FRAME_BYTES:
                    yield close_frame()
                    if bundle.plain >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if waiting:
            yield close_frame()
        if bundle:
            bundle.close()

    return write


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row into bundles under ``folder``; returns the index of records.

    The index has ``record_id`` (the page id as text) and ``INDEX_COLUMNS``, and
    must be written or read once only, as reading it writes the bundles.  A task
    that is run again writes new bundles; those of its first try stay without an
    index entry.  A NULL payload is empty, a NULL url is left out.  A row without
    an id is stored as record ``none`` and never referred to.  Repeated rows are
    all stored, with their payload."""
    work = Workspace(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    signed = rows.withColumn("digest", F.sha2("payload", 256))
    first = work.keep(signed.where((F.length("payload") >= REVISIT_FROM_BYTES) & F.col("id").isNotNull())
                      .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"), "repeated")
    refers_to = F.when(F.col("id") != F.col("first"), F.col("first").cast("string"))
    linked = signed.join(first, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("none")), "url",
        F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")), "digest", refers_to)
    return linked.mapInArrow(_writer(folder), f"record_id string, {INDEX_COLUMNS}")


def _read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for bundle, frame, records in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            store, name = fs.FileSystem.from_uri(bundle)
            with store.open_input_file(name) as source:
                start, size = read_seek_table(source)[frame]
                source.seek(start)
                plain = zstandard.ZstdDecompressor().decompress(source.read(size))
            rows = []
            for r in records:
                headers, payload = parse_record(plain[r["record_start"]:r["record_start"] + r["record_bytes"]])
                digest = hashlib.sha256(payload).hexdigest()
                told, revisit = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"] == "revisit"
                if not revisit and digest != told:
                    raise ValueError(f"{bundle}: the payload of {headers['WARC-Record-ID']} does not match its digest")
                strip = lambda x: x and x.removeprefix("<urn:page:").removesuffix(">")
                rows.append((strip(headers["WARC-Record-ID"]), headers["WARC-Type"], None if revisit else len(payload),
                             told, strip(headers.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_archives(index: DataFrame) -> DataFrame:
    """Every indexed record: ``record_id, record_type, payload_bytes, payload_digest, refers_to``.

    Frames are found by their bundle's seek table.  Payloads are checked against
    their digests; the length of a revisited payload is left NULL."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("record_start", "record_bytes")).alias("records"))
    return frames.mapInArrow(_read_frames, "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read it back from the bundles, one row per page."""
    pages = read_table(spark, sf_dir, "pages")
    work = Workspace(spark, "archived-pages")
    index = work.keep(write_archives(pages, f"{work.root}/bundles"), "index")
    records = work.keep(read_archives(index), "records")
    full = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("revisited_bytes"))
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to").withColumn("payload_bytes", F.col("revisited_bytes"))
    kind = dict(pages.dtypes)["page_id"]
    every = records.where("record_type = 'response'").unionByName(revisits.drop("revisited_bytes"))
    return every.select(F.expr(f"try_cast(record_id as {kind})").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.expr(f"try_cast(refers_to as {kind})").alias("refers_to"))
