"""Web archives: WARC records in Zstandard files, one frame for each record.

An archive may begin with a skippable frame that holds a dictionary, which all
its records are compressed with. The reader streams an archive record by
record, so a task needs memory for one record, however long the archive is.

The writer leaves files to Spark, so that a lost executor or a repeated task
leaves no half-written or doubled archive, in any file system that Spark
writes to. Spark ends each line of a text file with a separator; here a line is
a frame, and the separator is a skippable frame without content, which readers
pass over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir

FRAME = 0xFD2FB528
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY = 0xEC30A437
SEPARATOR = "P*M\x18\0\0\0\0"  # the skippable frame 0x184D2A50 with no content

DICTIONARY_BYTES = 32_768
LEARN_BYTES = 1 << 20  # records that a dictionary is made from, per archive
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
REVISIT_FROM = 100  # bytes from which an equal payload isn't stored again

PAGE_ID = "urn:page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORDS = ("archive string, record_type string, record_id string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def record(page: dict, date: str) -> bytes:
    """The WARC record of a page (page_id, url, payload, payload_digest,
    payload_bytes, refers_to); a revisit leaves its payload out."""
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<{PAGE_ID}{page['refers_to']}>"}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" \
        % page["payload_bytes"] + (b"" if revisit else page["payload"])
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def archive_frames(records: Iterable[bytes]) -> Iterator[bytes]:
    """The frames of an archive: a dictionary made from its first records, if
    there are enough of them, and one frame for each record."""
    records, first, size = iter(records), [], 0
    for data in records:
        first.append(data)
        if (size := size + len(data)) >= LEARN_BYTES:
            break
    if not first:
        return
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=1024, d=8)
        content = dictionary.as_bytes()
        yield DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    except zstandard.ZstdError:  # too few or too short records for a dictionary
        pass
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for some in (first, records):
        yield from map(compressor.compress, some)


def write_archives(pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM) -> None:
    """Write a record for each row of ``pages`` (page_id, url, payload) into
    archives under the new folder ``path``, one for each partition.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with
    the smallest page_id is a response and the others are revisits that refer to
    it; all other rows are responses. A null payload counts as empty. Rows that
    repeat the smallest page_id are all responses, and so are equal payloads
    without any page_id. An empty table gives a folder without records.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    sized = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    # Written, so that Spark knows whether the list is short enough to broadcast;
    # if so, no payload is shuffled.
    repeated = new_work_dir(pages.sparkSession, "repeated-payloads")
    sized.where(F.col("payload_bytes") >= revisit_from).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n") \
        .write.parquet(repeated)
    marked = sized.join(pages.sparkSession.read.parquet(repeated), "payload_digest", "left") \
        .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first_id")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, done, size = (record(page, date) for batch in batches for page in batch.to_pylist()), [], 0
        for frame in archive_frames(records):
            done.append(frame)
            size += len(frame)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["frame"])
                done, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["frame"])

    marked.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")) \
        .write.option("lineSep", SEPARATOR).text(path)


def archive_records(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each record's frame. An archive that is cut off or holds
    anything else raises ``ValueError``."""
    decompressor, at_start, data = zstandard.ZstdDecompressor(), True, b""

    def filled(size: int) -> bytes:
        parts, missing = [data], size - len(data)
        while missing > 0:
            if not (more := stream.read(max(missing, READ_BYTES))):
                raise ValueError("the archive is cut off")
            parts.append(more)
            missing -= len(more)
        return b"".join(parts)

    while data or (data := stream.read(READ_BYTES)):
        data = filled(4)
        magic = int.from_bytes(data[:4], "little")
        if magic in SKIPPABLE:
            data = filled(8)
            end = 8 + int.from_bytes(data[4:8], "little")
            data = filled(end)
            if at_start and magic == DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(data[8:end]))
            data = data[end:]
        elif magic == FRAME:
            frame, parts = decompressor.decompressobj(), []
            while True:
                try:
                    parts.append(frame.decompress(data))
                except zstandard.ZstdError as broken:
                    raise ValueError(f"a frame is damaged: {broken}") from broken
                if frame.eof:
                    break
                if not (data := stream.read(READ_BYTES)):
                    raise ValueError("the archive is cut off")
            data = frame.unused_data
            yield b"".join(parts)
        else:
            raise ValueError("not a Zstandard frame")
        at_start = False


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of a leading frame, which may itself be compressed."""
    if int.from_bytes(content[:4], "little") == FRAME:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if int.from_bytes(content[:4], "little") != DICTIONARY:
        raise ValueError("the leading frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _fields(head: bytes) -> dict[str, str]:
    named = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in named}


def parse_record(data: bytes) -> dict:
    """A record's columns (``RECORDS``, without the archive). Missing headers,
    a length that isn't that of the content, or a SHA-256 digest that isn't
    that of the payload raise ``ValueError``.

    The payload of an HTTP response is its body. A revisit's payload is null;
    its length is the one that the HTTP header gives.
    """
    head, end, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not head.startswith(b"WARC/1.") or not end:
        raise ValueError("a frame doesn't begin with a WARC header")
    if missing := [name for name in REQUIRED if not fields.get(name)]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    if not re.fullmatch("[0-9]+", fields["content-length"]) or not block.endswith(b"\r\n\r\n") \
            or len(block) - 4 != int(fields["content-length"]):
        raise ValueError(f"{fields['warc-record-id']} doesn't have the length that its header gives")
    payload, http = block[:-4], {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(head)
    size, digest = len(payload), fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        payload, size = None, int(http.get("content-length", size))
    elif "warc-truncated" not in fields:
        if int(http.get("content-length", size)) != size:
            raise ValueError(f"{fields['warc-record-id']} lacks a part of its payload")
        if (digest or "").startswith("sha256:") and digest[7:].lower() != hashlib.sha256(payload).hexdigest():
            raise ValueError(f"{fields['warc-record-id']} doesn't have the digest that its header gives")
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": size, "payload": payload}


def _open(path: str) -> BinaryIO:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_stream(re.sub("^file:/*", "/", path), compression=None)
    system, place = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return system.open_input_stream(place, compression=None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path`` (columns ``RECORDS``).

    Without ``payloads`` that column is null, though payloads are still checked.
    A record that doesn't pass ``parse_record`` fails the job, naming its archive.
    Archives are opened where they lie by Arrow's file systems.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload"
                        else pa.string()) for name in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for archive in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open(archive) as stream:
                try:
                    for data in archive_records(stream):
                        row = parse_record(data)
                        rows.append(row | {"archive": archive} | ({} if payloads else {"payload": None}))
                        size += 500 + (len(row["payload"] or b"") if payloads else 0)
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, size = [], 0
                except ValueError as wrong:
                    raise ValueError(f"{archive}: {wrong}") from wrong
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).where("length > 0").select("path") \
        .mapInArrow(records, RECORDS)
