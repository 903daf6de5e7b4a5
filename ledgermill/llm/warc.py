"""Sink and splittable source for WARC files (ISO 28500), either uncompressed or gzipped per record.

Executors open the files through PyArrow, so folders can be on any shared file system it supports.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, substr
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.workers import CHUNK_BYTES, ship_package
from ledgermill.sources import files
from ledgermill.sources.workspace import materialize

SPLIT_BYTES = 16 << 20
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)

_GZIP_MARK = b"\x1f\x8b\x08"
_PLAIN_MARK = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_READ_AHEAD_BYTES = 8192


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``url`` and ``html`` as resource records to a new folder, and return ``file`` and ``n_records`` per file.

    Every row becomes a record: null HTML gives an empty block, and a null URL omits the target URI. Files are
    written to a temporary path and renamed once complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    ship_package(spark)
    root = files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, base_path) = TaskContext.get(), resolve_file_system(root)
        rows = (
            (url.as_py(), block.as_py())
            for batch in batches
            for url, block in zip(batch["url"], batch["block"])
        )
        for file_index, first_row in enumerate(rows):
            file_name = f"pages-{task.partitionId():05d}-{file_index:05d}.warc.gz"
            temp_path = f"{base_path}/.{file_name}.{task.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for n_records, (url, block) in enumerate(chain([first_row], rows), 1):
                    stream.write(
                        zlib.compress(
                            _format_record(
                                f"{timestamp}/{file_name}/{n_records}",
                                timestamp,
                                url,
                                block,
                            ),
                            1,
                            _GZIP_WBITS,
                        )
                    )
                    if stream.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    blocks_df = pages.select(
        col("url").cast("string"), text_or_empty("html").cast("binary").alias("block")
    )
    return materialize(
        blocks_df.mapInArrow(write_partition, "file string, n_records long")
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the WARC files in a folder as `RECORD_SCHEMA` rows, skipping corrupt records."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for record in (
            record for _, split in open_splits(batches) for record in split.records()
        ):
            records.append(record)
            if (
                n_bytes := n_bytes + len(record["block"]) + record["length"]
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return list_splits(spark, folder, split_bytes).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def list_splits(spark: SparkSession, folder: str, split_bytes: int) -> DataFrame:
    """List the non-empty WARC files under a folder as byte ranges ``(root, file, start, end)``, partitioned across tasks."""
    ship_package(spark)
    root = files.qualify_path(spark, folder)
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = files_df.where("length > 0").select(
        substr("path", lit(len(root) + 2)).alias("file"), "length", starts
    )
    end = least(col("start") + split_bytes, "length").alias("end")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return splits_df.select(lit(root).alias("root"), "file", "start", end).repartition(
        n_partitions, "file", "start"
    )


def open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Split]]:
    """Yield each `list_splits` row with its opened `Split`. Runs inside a task."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        fs, base_path = resolve_file_system(row["root"])
        with fs.open_input_file(f"{base_path}/{row['file']}") as source:
            yield row, Split(source, row["file"], row["start"], row["end"])


def resolve_file_system(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified folder URI."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", root), safe=":/@")
    )


class Split:
    """A byte range of a file. Covers the records that start in the range, reading past its end to finish the last one."""

    def __init__(self, source: pa.NativeFile, file: str, start: int, end: int):
        self._source = source
        self._file = file
        self.start = start
        self._size = source.size()
        self.content = source.read_at(end - start, start)

    def records(self) -> Iterator[dict]:
        """Yield the valid records. They are located by magic bytes, so a corrupt record does not affect the others.

        As a result, a split that starts inside an embedded, uncompressed WARC file also yields that file's records.
        """
        is_gzip = self._file.endswith(".gz")
        magic, read_record = (
            (_GZIP_MARK, self._inflate) if is_gzip else (_PLAIN_MARK, self._delimit)
        )
        buffer = self._read(self.start, len(self.content) + len(magic) - 1)
        position = 0
        while (position := buffer.find(magic, position)) >= 0:
            content, length = read_record(self.start + position)
            if record := _parse_record(content):
                yield {
                    "file": self._file,
                    "offset": self.start + position,
                    "length": length,
                } | record
            position += length if record else 1

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = min(n_bytes, self._size - offset)
        position = offset - self.start
        if position + n_bytes <= len(self.content):
            return self.content[position : position + n_bytes]
        return self._source.read_at(n_bytes, offset)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Return the decompressed gzip member at an offset and its compressed length, or ``(b"", 0)`` if truncated or corrupt."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        try:
            while not decompressor.eof and (
                compressed := self._read(
                    offset + length, max(length, _READ_AHEAD_BYTES)
                )
            ):
                parts.append(decompressor.decompress(compressed))
                length += len(compressed)
        except zlib.error:
            return b"", 0
        return (
            (b"".join(parts), length - len(decompressor.unused_data))
            if decompressor.eof
            else (b"", 0)
        )

    def _delimit(self, offset: int) -> tuple[bytes, int]:
        """Return the uncompressed record at an offset and its length, based on its Content-Length header."""
        n_bytes = _READ_AHEAD_BYTES
        while (
            _BLANK_LINE not in (prefix := self._read(offset, n_bytes))
            and len(prefix) == n_bytes
        ):
            n_bytes *= 2
        header = prefix.partition(_BLANK_LINE)[0]
        length = (
            len(header)
            + (_content_length(_parse_header_fields(header)) or 0)
            + 2 * len(_BLANK_LINE)
        )
        return self._read(offset, length), length


def _format_record(
    record_key: str, timestamp: str, url: str | None, block: bytes
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key}/{digest}').urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{field}: {value}" for field, value in fields.items() if value is not None
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(content: bytes) -> dict | None:
    """Return a record's fields and a ``digest`` of all its bytes, or None if its framing, length or block digest is invalid."""
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    block = rest.removesuffix(_BLANK_LINE)
    is_well_formed = (
        header.startswith(_PLAIN_MARK)
        and len(block) < len(rest)
        and _content_length(fields) == len(block)
    )
    if not is_well_formed or not _matches_digest(
        block, fields.get("warc-block-digest", "")
    ):
        return None
    column_to_field = {
        "type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    metadata = {column: fields.get(field) for column, field in column_to_field.items()}
    return metadata | {"block": block, "digest": hashlib.sha256(content).digest()}


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }


def _content_length(fields: dict[str, str]) -> int | None:
    match = re.fullmatch(r"([0-9]{1,18})\s*", fields.get("content-length", ""))
    return int(match[1]) if match else None


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Check a block against its declared base32 or hex digest. Unknown algorithms always pass."""
    algorithm, _, value = declared_digest.strip().lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
