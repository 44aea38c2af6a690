"""Read and write indexed WARC 1.1 archives, with byte-range access to any subset of records.

Each record is a separate gzip member, as is standard for ``.warc.gz``. Tasks access the archives through PyArrow
file systems, so the folder must be on shared storage such as a mounted path, HDFS or S3.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cytolake.llm import frames
from cytolake.llm.lanes import salted_join
from cytolake.llm.texts import batched
from cytolake.runtime import scratch_scope
from cytolake.sources.files import HadoopFileSystem, literal_path

COMPRESSION_LEVEL = 3
MAX_FILE_RECORDS = 100_000
# Selected records that start in the same file section of this size are read by the same task.
SECTION_BYTES = 4 << 20
TASK_BYTES = 128 << 20
# Target salt bucket size when joining duplicate payloads to their original, and the estimated overhead per header.
LANE_BYTES = 64 << 20
HEADER_BYTES = 512

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DESCRIPTION = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to", pa.string()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_DESCRIPTION,
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("file", pa.string()),
    ]
)
RECORD_SCHEMA = pa.schema([*_DESCRIPTION, ("payload", pa.binary())])


class DamagedRecord(ValueError):
    """Raised when the bytes at an indexed location do not match the record that was written."""


class ByteRange(NamedTuple):
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the index, which is stored alongside the archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a
    response record and the rest become revisit records. Rows tied for the largest id are all responses, and null ids
    sort lowest. A null payload is treated as empty. A null URL omits its header; otherwise, characters that are invalid
    in a URI are percent-encoded. Other columns are ignored, and empty input produces an empty index and no archives.
    A payload is never split across records, even if it exceeds ``max_file_bytes``.

    Files are published only once complete, under content-addressed names, so task retries are safe.
    """
    spark = pages.sparkSession
    folder = HadoopFileSystem(spark).absolute(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("binary").alias("url"),
        frames.utf8_bytes(payload_col).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    n_bytes = F.sum(F.length("payload").cast("long") + HEADER_BYTES).alias("n_bytes")
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n"),
            n_bytes,
        )
        .where("n > 1")
        .drop("n")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        records = (
            _format_record(date, **row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            yield _write_file(chain([first_record], records), folder, max_file_bytes)

    with scratch_scope(spark):
        page_key = F.struct("page_id", "url")
        joined = salted_join(
            hashed, originals, "content", "n_bytes", LANE_BYTES, page_key, "left"
        ).drop("content")
        joined.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive folder's index, which holds each record's metadata, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        literal_path(f"{folder}/index")
    )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Read the records referenced by ``index_rows``. All output columns are parsed from the archives.

    Records at most ``max_gap`` bytes apart are fetched in a single read. A revisit record has a null ``payload``, and
    its ``refers_to`` holds the response's ``record_id``. A record that fails checksum, length or digest validation
    raises ``DamagedRecord``. Duplicate index rows produce duplicate output rows.
    """
    folder = HadoopFileSystem(index_rows.sparkSession).absolute(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for file_name, file_entries in groupby(entries, lambda entry: entry[0]):
            with filesystem.open_input_file(f"{root}/{file_name}") as archive:
                for merged, parts in coalesce_ranges(
                    (ByteRange(*entry[1:]) for entry in file_entries), max_gap
                ):
                    data = memoryview(archive.read_at(merged.length, merged.offset))
                    records = (
                        _parse_record(
                            data[part.offset - merged.offset :][: part.length]
                        )
                        for part in parts
                    )
                    for chunk in batched(
                        records,
                        lambda record: len(record["payload"] or b""),
                        SECTION_BYTES,
                    ):
                        yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    # Index rows are far smaller than the records they reference, so adaptive execution would choose too few tasks.
    n_bytes = index_rows.agg(F.sum("length")).first()[0] or 0
    n_partitions = frames.choose_bucket_count(
        index_rows.sparkSession, n_bytes, TASK_BYTES
    )
    return (
        index_rows.select("file", "offset", "length")
        .repartition(n_partitions, "file", F.floor(F.col("offset") / SECTION_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int
) -> Iterator[tuple[ByteRange, list[ByteRange]]]:
    """Merge nearby sorted byte ranges and yield each merged range with the ranges it covers.

    A merged range spans at most ``SECTION_BYTES``, unless it holds a single larger record.
    """
    parts: list[ByteRange] = []
    for part in ranges:
        if parts and (
            part.offset - parts[-1].end > max_gap
            or part.end - parts[0].offset > SECTION_BYTES
        ):
            yield ByteRange(parts[0].offset, parts[-1].end - parts[0].offset), parts
            parts = []
        parts.append(part)
    if parts:
        yield ByteRange(parts[0].offset, parts[-1].end - parts[0].offset), parts


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(folder, safe=":/@"))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: bytes | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id. Identical rows share an id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _format_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Serialize a WARC record and return its index metadata and compressed bytes."""
    digest = _payload_digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(original["page_id"], original["url"], digest)
            if is_revisit
            else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = {name: str(value) for name, value in fields.items() if value is not None}
    header = "\r\n".join(["WARC/1.1", *map(": ".join, fields.items())]).encode()
    return _record_metadata(fields), zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, _GZIP
    )


def _record_metadata(fields: dict[str, str]) -> dict:
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _parse_record(gzip_member: memoryview) -> dict:
    try:
        header, _, body = zlib.decompress(gzip_member, _GZIP).partition(_BLANK_LINE)
    except zlib.error as error:
        raise DamagedRecord(f"Not a whole gzip member: {error}") from error
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record = _record_metadata(fields)
    n_bytes = int(fields["Content-Length"])
    payload = (
        body[:n_bytes].partition(_BLANK_LINE)[2]
        if record["record_type"] == "response"
        else None
    )
    if (
        body[n_bytes:] != _BLANK_LINE
        or payload is not None
        and _payload_digest(payload) != record["payload_digest"]
    ):
        raise DamagedRecord(
            f"Record {record['record_id']} does not match its length or digest"
        )
    return {**record, "payload": payload}


def _write_file(
    records: Iterator[tuple[dict, bytes]], folder: str, max_bytes: int
) -> pa.RecordBatch:
    """Write records to one archive until it reaches the size or record limit, and return its index entries."""
    filesystem, root = _open_folder(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    hasher = hashlib.sha1()
    entries = []
    offset = 0
    with filesystem.open_output_stream(temp_path, buffer_size=SECTION_BYTES) as archive:
        for metadata, gzip_member in records:
            archive.write(gzip_member)
            hasher.update(gzip_member)
            entries.append({**metadata, "offset": offset, "length": len(gzip_member)})
            offset += len(gzip_member)
            if offset >= max_bytes or len(entries) == MAX_FILE_RECORDS:
                break
    file_name = (
        f"pages-{TaskContext.get().partitionId():05}-{hasher.hexdigest()[:16]}.warc.gz"
    )
    filesystem.move(temp_path, f"{root}/{file_name}")
    return pa.RecordBatch.from_pylist(
        [{**entry, "file": file_name} for entry in entries], INDEX_SCHEMA
    )
