"""Web pages in WARC archives that can be read from the middle.

An archive ("bundle") is a sequence of independent Zstandard frames, each holding some whole
WARC records, and ends with a seek table in a skippable frame: any Zstandard tool unpacks it
from the start, and a reader that knows a record's frame unpacks that frame alone.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpointed

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
#: The seek table's magic numbers: of a skippable frame, and of the table's last four bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID_PREFIX = "urn:page:"
UNCHANGED_ADDRESS = "X-Page-Address"


def warc_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if the page refers to another."""
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{ID_PREFIX}{quote(page or '')}>"), ("WARC-Date", date),
        # An address that is no valid URI is also kept as it was.
        ("WARC-Target-URI", target), (UNCHANGED_ADDRESS, None if target == (url or None) else quote(url)), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<{ID_PREFIX}{quote(refers_to)}>"),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record in an unpacked frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        yield fields, data[data.index(b"\r\n\r\n", body, end) + 4 : end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for (packed, unpacked) sizes of the frames before it."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def read_seek_table(file) -> list[tuple[int, int]]:
    """(offset, packed size) of each frame of an open bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    packed = [sizes[0] for sizes in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_before, size) for sum_before, size in zip(_running(packed), packed)]


def _running(sizes: list[int]) -> Iterator[int]:
    total = 0
    for size in sizes:
        yield total
        total += size


class _Bundle:
    """A bundle being written; the file counts only once its index rows are handed on."""

    def __init__(self, folder: str) -> None:
        import zstandard
        from pyarrow import fs

        self.system, path = fs.FileSystem.from_uri(folder)
        self.system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = f"{path}/{self.name}"
        self.file = self.system.open_output_stream(self.path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.written = 0

    def add(self, frame: bytes) -> int:
        """Write a frame and return its offset."""
        packed, offset = self.packer.compress(frame), self.written
        self.file.write(packed)
        self.frames.append((len(packed), len(frame)))
        self.written += len(packed)
        return offset

    def close(self) -> None:
        self.file.write(seek_table(self.frames))
        self.file.close()

    def abandon(self) -> None:
        self.file.close()
        self.system.delete_file(self.path)


INDEX = "page string, bundle string, frame_offset bigint, frame_bytes bigint, record_offset bigint"


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, places = None, bytearray(), []

        def flush() -> pa.RecordBatch:
            offset = bundle.add(bytes(frame))
            packed = bundle.frames[-1][0]
            rows = [{"page": page, "bundle": bundle.name, "frame_offset": offset, "frame_bytes": packed, "record_offset": at} for page, at in places]
            frame.clear()
            places.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([("page", pa.string()), ("bundle", pa.string()), ("frame_offset", pa.int64()),
                                                               ("frame_bytes", pa.int64()), ("record_offset", pa.int64())]))

        try:
            for batch in batches:
                columns = [batch.column(name) for name in ("page", "url", "payload", "digest", "refers_to")]
                for row in range(batch.num_rows):
                    page, url, payload, digest, refers_to = (column[row].as_py() for column in columns)
                    bundle = bundle or _Bundle(folder)
                    places.append((page, len(frame)))
                    frame += warc_record(page, url, payload, digest, refers_to, date)
                    if len(frame) >= FRAME_BYTES:
                        yield flush()
                        if bundle.written >= BUNDLE_BYTES:
                            bundle.close()
                            bundle = None
            if places:
                yield flush()
            if bundle:
                bundle.close()
        except BaseException:
            if bundle and not bundle.file.closed:
                bundle.abandon()
            raise

    return write


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per page into bundles in ``folder`` and return their index.

    Of pages with equal payloads of at least 100 bytes, the one with the least id holds the
    payload and the others refer to it.  The index has one row per page: its id as text,
    the bundle's file name, the place of its frame in the file and of the record in the
    unpacked frame.  Files that the index doesn't name are left from tasks that were lost.

    ``folder`` is a path or address that all machines reach.  ``date`` is the capture date,
    which the table doesn't have.  A null page is an empty payload.  A page without id has
    a record, but nothing refers to it.  Other columns are ignored.
    """
    payload = F.coalesce(F.encode(html_column, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")) \
        .where("copies > 1").select("digest", "first")
    rows = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("page"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    return checkpointed(rows.mapInArrow(_write(folder, date), INDEX))


def _described(data: bytes) -> Iterator[dict]:
    for fields, payload in parse_records(data):
        revisit = fields["WARC-Type"] == "revisit"
        name = lambda key: unquote(fields[key][len(ID_PREFIX) + 1 : -1]) or None if key in fields else None
        yield {"page": name("WARC-Record-ID"), "url": unquote(fields[UNCHANGED_ADDRESS]) if UNCHANGED_ADDRESS in fields else fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "refers_to": name("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
               "payload": None if revisit else payload}


RECORDS = "page string, url string, record_type string, refers_to string, payload_digest string, payload binary"


def _unpack(folder: str, whole_bundles: bool):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.string()) for c in RECORDS.split(", ")])
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['bundle']}") as file:
                    for offset, size in read_seek_table(file) if whole_bundles else [(row["frame_offset"], row["frame_bytes"])]:
                        file.seek(offset)
                        data = zstandard.ZstdDecompressor().decompress(file.read(size))
                        found = list(_described(data if whole_bundles else b"".join(_single(data, at) for at in row["records"])))
                        yield pa.RecordBatch.from_pylist(found, schema)

    return unpack


def _single(data: bytes, at: int) -> bytes:
    """The record that begins at ``at``."""
    body = data.index(b"\r\n\r\n", at) + 4
    length = data[at:body].rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0]
    return data[at : body + int(length) + 4]


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the index's bundles; a revisit has no payload of its own."""
    bundles = index.select("bundle").distinct()
    return bundles.repartition("bundle").mapInArrow(_unpack(folder, True), RECORDS)


def read_pages(index: DataFrame, folder: str, pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The records of some pages, unpacking only the frames that hold them."""
    wanted = index.join(pages.select(F.col(id_column).cast("string").alias("page")).distinct(), "page", "left_semi")
    frames = wanted.groupBy("bundle", "frame_offset", "frame_bytes").agg(F.sort_array(F.collect_list("record_offset")).alias("records"))
    return frames.mapInArrow(_unpack(folder, False), RECORDS)
