"""Web pages in WARC archives that can be read from any record on.

An archive is a row of independent Zstandard frames, each holding several
whole records, and ends with a seek table in a skippable frame.  Ordinary
Zstandard tools unpack it; with the table a reader fetches one frame only.
The index maps each record to its frame and its offset inside it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.llm.common import work_folder, written
from shockwatch.llm.shared_files import new_file, open_file
from shockwatch.operators.joins import join_groups

# Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
# Payloads shorter than this are stored each time.
MIN_REVISIT_BYTES = 100
# Payload bytes that a reading task hands on at once.
PAYLOAD_AT_ONCE = 1 << 25
# Zstandard's seekable format: a skippable frame holding the table, closed by this number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = ("page_id {id}, archive string, frame bigint, frame_start bigint, frame_bytes bigint, "
         "record_start bigint, record_bytes bigint")


def record_id(page_id) -> str:
    """The record's URN; a null page has the highest number."""
    return uuid.UUID(int=(2**64 if pd.isna(page_id) else int(page_id) % 2**64)).urn


def page_of(record: str) -> int | None:
    number = uuid.UUID(record).int
    return None if number == 2**64 else number - 2**64 * (number >= 2**63)


def make_record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit that leaves the payload out."""
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the tables don't say when a page was fetched
        # White space would end the header line.
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " else c for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{record_id(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class ArchiveWriter:
    """Writes records to one archive and says where each of them lies."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.start, self.frames, self.pending, self.held = 0, [], [], 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Frame number, offset in the frame and length."""
        at = (len(self.frames), self.held, len(record))
        self.pending.append(record)
        self.held += len(record)
        if self.held >= self.frame_bytes:
            self.close_frame()
        return at

    def close_frame(self) -> None:
        if self.pending:
            packed = self.compressor.compress(b"".join(self.pending))
            self.out.write(packed)
            self.frames.append((self.start, len(packed), self.held))
            self.start, self.pending, self.held = self.start + len(packed), [], 0

    def finish(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", packed, plain) for _, packed, plain in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


def seek_table(archive) -> list[tuple[int, int, int]]:
    """Start, packed size and plain size of every frame, read from the end of an open archive."""
    end = archive.seek(0, 2) or archive.tell()
    archive.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", archive.read(9))
    if magic != SEEKABLE:
        raise ValueError("the archive has no seek table")
    archive.seek(end - 9 - 8 * count)
    frames, start = [], 0
    for packed, plain in struct.iter_unpack("<II", archive.read(8 * count)):
        frames.append((start, packed, plain))
        start += packed
    return frames


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: of equal payloads of 100 bytes or more, the page with the smallest id."""
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2("html", 256))
    repeated = (hashed.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return join_groups(hashed, repeated, ["digest"], "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one archive per task of ``pages`` (page_id, url, html) to ``folder`` and return the index.

    Every row gives one record.  A null html is an empty payload, a null url
    becomes ``about:blank``.  Rows that repeat the page_id of the stored
    response are stored again, not as revisits of themselves.  An empty table
    gives an empty index.  Other columns are ignored.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        archive, rows = f"{folder}/pages-{first['task'].iat[0]:05d}.warc.zst", []
        with new_file(archive) as out:
            writer = ArchiveWriter(out, frame_bytes)
            batch = first
            while batch is not None:
                for page, url, html, digest, refers_to in zip(
                        batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["refers_to"]):
                    payload = html.encode("utf-8", "surrogatepass")
                    rows.append((page, *writer.add(make_record(page, url, payload, digest, refers_to))))
                batch = next(batches, None)
            writer.finish()
        index = pd.DataFrame(rows, columns=["page_id", "frame", "record_start", "record_bytes"])
        spans = pd.DataFrame(writer.frames, columns=["frame_start", "frame_bytes", "plain"])
        yield index.join(spans, on="frame").assign(archive=archive)[
            ["page_id", "archive", "frame", "frame_start", "frame_bytes", "record_start", "record_bytes"]]

    id_type = pages.schema["page_id"].dataType.simpleString()
    # As text, since pandas turns whole numbers beside nulls into floating-point ones.
    marked = with_revisits(pages).withColumn("refers_to", F.col("refers_to").cast("string"))
    return written(marked.withColumn("task", F.spark_partition_id()).mapInPandas(
        write, INDEX.format(id=id_type)), "archive-index")


def read_archives(index: DataFrame, at_once: int = PAYLOAD_AT_ONCE) -> DataFrame:
    """Read the records of an index: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.

    Size and digest are those of the full payload; a revisit has no payload of
    its own.  Frames are dealt out over tasks and each is unpacked once; a task
    holds about ``at_once`` bytes of payloads.
    """
    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes",
                                           "payload_digest", "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, held, frame = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            rows, size_held = [], 0
            for archive, start, size, at, length in zip(*(batch[c] for c in (
                    "archive", "frame_start", "frame_bytes", "record_start", "record_bytes"))):
                if held != (archive, start):
                    with open_file(archive) as file:
                        file.seek(start)
                        held, frame = (archive, start), unpack.decompress(file.read(size))
                fields, http, payload = parse_record(frame[at: at + length])
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{archive}: the payload of {fields['WARC-Record-ID']} is damaged")
                other = fields.get("WARC-Refers-To")
                rows.append((page_of(fields["WARC-Record-ID"].strip("<>")), fields["WARC-Target-URI"], kind,
                             other and page_of(other.strip("<>")), int(http["Content-Length"]), digest, payload))
                size_held += len(payload)
                if size_held >= at_once:
                    yield frame_of(rows)
                    rows, size_held = [], 0
            yield frame_of(rows)

    return index.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "record_start").mapInPandas(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` to archives in a shared folder and read every record back."""
    return read_archives(write_archives(pages, folder or work_folder(pages.sparkSession, "archives")))
