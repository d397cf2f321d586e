"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive may start with a dictionary in a skippable frame; every record then is a frame of its
own, compressed with it. Records can so be read one at a time, and a damaged one is found by its
frame, its headers or its lengths.

Archives are written by Spark's own text writer, which reaches every file system and leaves no
half-written files behind: each row is a frame, and the separator that the writer puts after a row
is an empty skippable frame, which readers of the format pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
# Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 100
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 2 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("record_id long, record_type string, target_uri string, date string, payload_digest string, "
          "payload_bytes long, refers_to long, payload binary, problem string")


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``digest`` (SHA-256) and ``refers_to``: for a repeated payload of at least
    ``REVISIT_BYTES``, the smallest id that has it; null for that page itself and all others."""
    pages = pages.withColumn("digest", F.sha2(F.coalesce(payload_col, F.lit("")), 256))
    large = pages.where(F.octet_length(payload_col) >= REVISIT_BYTES).select(id_col, "digest")
    first = large.groupBy("digest").agg(F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # The pages themselves are joined by id as well, so that a payload with many copies isn't one
    # key. The digest tells pages apart that repeat an id.
    repeats = large.join(first.drop("n"), "digest").where(F.col(id_col) > F.col("refers_to")).select(id_col, "digest", "refers_to").distinct()
    return pages.join(repeats, [id_col, "digest"], "left")


def record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: WARC headers, the HTTP response's headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), uri or "")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date, "WARC-Target-URI": uri,
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response",
               "Content-Length": len(block)}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the first records, or none where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into archives below ``path``, one archive per partition.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a response
    and the others are revisits that refer to it. Null payloads are empty; rows that repeat an id
    are written as they are. An empty table leaves a folder without records."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row["id"], row["uri"], (row["payload"] or "").encode(), row["digest"], row["refers_to"], date)
                   for batch in batches for row in batch.to_pylist())
        first, size = [], 0
        for item in records:
            first.append(item)
            size += len(item)
            if size > SAMPLE_BYTES:
                break
        learned = trained(first) if first else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
        if learned:
            content = learned.as_bytes()
            yield pa.record_batch([[struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content]], ["frame"])
        for source in (first, records):
            for item in source:
                yield pa.record_batch([[packer.compress(item)]], ["frame"])

    named = with_revisits(pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"),
                                       F.col(payload_col).alias("payload")), "id", "payload")
    named = named.select("id", "uri", "payload", "digest", "refers_to")
    (named.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path))


def unpacked(archive: memoryview) -> Iterator[bytes]:
    """The content of every frame but the skippable ones."""
    learned, at = None, 0
    while at < len(archive):
        magic = int.from_bytes(archive[at:at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(archive[at + 4:at + 8], "little")
            if at == 0 and magic == DICTIONARY_MAGIC:
                content = bytes(archive[8:8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                learned = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=learned).decompressobj(), []
        while not frame.eof:
            piece = archive[at:at + (16 << 10)]
            if not len(piece):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def number_of(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def parsed(content: bytes) -> dict:
    """The fields of a record and the first ``problem`` with its headers, lengths or digest."""
    head, cut, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    out = {"record_id": number_of(headers.get("warc-record-id")), "record_type": headers.get("warc-type"),
           "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
           "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "refers_to": number_of(headers.get("warc-refers-to"))}
    length = headers.get("content-length", "")
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date") if n not in headers]
    if not version.startswith("WARC/1.") or not cut:
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": f"no {', '.join(missing)}"}
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": f"Content-Length {length or 'missing'}, block of {max(0, len(rest) - 4)} bytes"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    out["payload_bytes"] = int(size[1]) if size else len(payload)
    if out["record_type"] != "response":
        return out
    out["payload"] = payload
    if len(payload) != out["payload_bytes"]:
        return out | {"problem": f"payload of {len(payload)} bytes, {out['payload_bytes']} announced"}
    if out["payload_digest"] and hashlib.sha256(payload).hexdigest() != out["payload_digest"].lower():
        return out | {"problem": "payload digest differs"}
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the archives below ``path``.

    ``record_id`` and ``refers_to`` are page numbers; ``payload_bytes`` is the full payload's size,
    also for revisits, whose ``payload`` is null. A record with a fault is returned with its
    ``problem``; after a damaged frame the rest of the archive can't be read, which is one row.
    An archive is read by one task, which holds its compressed bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("date", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("refers_to", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
        held, size = [], 0
        for batch in batches:
            for archive in batch["content"]:
                contents = unpacked(memoryview(archive.as_buffer()))
                while True:
                    try:
                        content = next(contents, None)
                    except (zstandard.ZstdError, struct.error) as error:
                        held.append({"problem": f"damaged frame: {error}"})
                        break
                    if content is None:
                        break
                    held.append(parsed(content))
                    size += len(content)
                    if size > (8 << 20):
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, FIELDS)
