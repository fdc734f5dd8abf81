"""Read and write dictionary-compressed WARC archives.

Archives follow the IIPC "Zstandard Compression for WARC Files" layout: a skippable frame containing
the dictionary, then one frame per record. This allows random access to any record by offset, while
the shared dictionary compresses content that is common across pages.
"""

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortkit.llm.batches import split_batches
from cohortkit.llm.frames import (
    draw,
    join_salted,
    add_salt,
    salt_bitmap_agg,
    materialize,
)
from cohortkit.runtime import get_shuffle_partitions
from cohortkit.sources.files import qualify_path

CHUNK_BYTES = 8 << 20
SAMPLE_BYTES_PER_RECORD = 16 << 10

_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_TARGET = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")

# Zstandard cannot train on fewer records, so smaller samples are used as a raw content dictionary.
_MIN_TRAINING_RECORDS = 16

_INDEX_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("size", pa.int64()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    dictionary_bytes: int = 112_640,
    training_records: int = 2_000,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new ``output_dir``.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest page_id is written as a response and the rest as revisits of it. The
    dictionary is trained on at most ``training_records`` records sampled from all pages. The writer
    rolls over to a new archive once the current one reaches ``archive_bytes``.

    Returns the index (page_id, archive, offset, size), which is committed to ``output_dir/index``.
    Each task attempt writes uniquely named archives and only indexed archives are visible to
    readers, so task failures and retries are safe.

    Null html becomes an empty payload, and a null URL reads back as null. Control characters and
    spaces in URLs are percent-encoded. A row with a null page_id is written as a response and is
    never referenced. Duplicate rows each get a record. Pages are never truncated, extra columns
    are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("payload_bytes"),
    )
    digests_df = materialize(
        payloads_df.select("page_id", "digest", "payload_bytes"), "payload-digests"
    )
    revisits_df = _find_revisits(
        digests_df.where(F.col("payload_bytes") >= min_revisit_bytes)
    )
    samples = _sample_records(payloads_df, digests_df.count(), training_records, date)
    archive = _ArchiveConfig(
        qualify_path(spark, output_dir),
        date,
        _train_dictionary(samples, dictionary_bytes, level),
        level,
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            b.to_pylist() for b in split_batches(batches, "payload", CHUNK_BYTES)
        )
        for first in records:
            for entries in batched(
                archive.write(chain([first], records), archive_bytes), 10_000
            ):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)

    records_df = payloads_df.join(
        materialize(revisits_df, "revisits"), ["page_id", "digest"], "left"
    )
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{output_dir}/index")
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the record index: page_id, archive, offset and compressed size."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream records from the indexed archives in ``archive_dir``, one archive at a time.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest (base32 SHA-1) and
    payload. Revisits have a null payload but carry the length and digest of the referenced response.
    Each response's length and digest are recomputed, and a mismatch fails the read.
    """
    folder_uri = qualify_path(spark, archive_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            with _open_input_file(f"{folder_uri}/{name}") as file:
                reader = _load_decompressor(file).stream_reader(
                    file, read_across_frames=True
                )
                for row in _parse_records(io.BufferedReader(reader)):
                    rows.append(row)
                    if (
                        buffered_bytes := buffered_bytes + row["payload_bytes"] + 1_000
                    ) > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives_df = read_index(spark, archive_dir).select("archive").distinct()
    partitioned_df = archives_df.repartitionByRange(
        get_shuffle_partitions(spark), "archive"
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_record(path: str, offset: int, size: int) -> dict[str, Any]:
    """Fetch one record by offset and size, reading only the dictionary and that record's frame."""
    with _open_input_file(path) as file:
        record = _load_decompressor(file).decompress(file.read_at(size, offset))
    return next(_parse_records(io.BytesIO(record)))


def _find_revisits(digests_df: DataFrame) -> DataFrame:
    salted_df = add_salt(digests_df.select("page_id", "digest"), "page_id")
    responses_df = (
        salted_df.groupBy("digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.max("page_id").alias("last"),
            salt_bitmap_agg(),
        )
        .where("refers_to < last")
    )
    joined_df = join_salted(salted_df, responses_df.drop("last"), ["digest"])
    return joined_df.where("page_id > refers_to").distinct()


def _sample_records(
    df: DataFrame, n_pages: int, max_records: int, date: str
) -> list[bytes]:
    """Sample size-capped records. Long pages keep their head and tail, where boilerplate repeats."""
    half = SAMPLE_BYTES_PER_RECORD // 2
    head_and_tail = F.concat(
        F.substring("payload", 1, half), F.substring("payload", -half, half)
    )
    payload = F.when(F.col("payload_bytes") > 2 * half, head_and_tail).otherwise(
        F.col("payload")
    )
    sample_df = (
        df.withColumn("draw", draw("page_id", "url"))
        .where(F.col("draw") * n_pages < max_records)
        .withColumns({"payload": payload, "url": F.substring("url", 1, half)})
        .orderBy("draw", "digest")
        .limit(max_records)
    )
    return [_serialize_record(row, date) for row in sample_df.toArrow().to_pylist()]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    if len(samples) < _MIN_TRAINING_RECORDS:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(
        size, samples, k=1024, d=8, level=level
    ).as_bytes()


@dataclass(frozen=True)
class _ArchiveConfig:
    """Settings shared by all archives written in a run."""

    folder_uri: str
    date: str
    dictionary: bytes
    level: int

    def write(self, pages: Iterator[Mapping], max_bytes: int) -> Iterator[dict]:
        """Write pages to a new file until it reaches ``max_bytes``, yielding their index entries."""
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, compression_dict, write_checksum=True
        )
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst"
        file_system, output_dir = FileSystem.from_uri(self.folder_uri)
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            f"{output_dir}/{name}", None, CHUNK_BYTES
        ) as file:
            offset = file.write(
                struct.pack(
                    _FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(self.dictionary)
                )
            )
            offset += file.write(self.dictionary)
            for page in pages:
                size = file.write(
                    compressor.compress(_serialize_record(page, self.date))
                )
                yield {
                    "page_id": page["page_id"],
                    "archive": name,
                    "offset": offset,
                    "size": size,
                }
                if (offset := offset + size) >= max_bytes:
                    return


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    refers_to = page.get("refers_to")
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (page["payload"] if refers_to is None else b"")
    url = _NO_TARGET if page["url"] is None else page["url"]
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(
            url if page["page_id"] is None else page["page_id"], digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest, date)
        fields["Refers-To-Page-ID"] = refers_to
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_key: int | str, digest: str, date: str) -> str:
    """Build a deterministic ID so that a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key}/{digest}/{date}')}>"


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _load_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary frame")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version")
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"]) + 4)[:-4])
        block.readline()
        length = int(_fields(block)["content-length"])
        digest = fields["warc-payload-digest"]
        payload = block.read() if fields["warc-type"] == "response" else None
        if payload is not None:
            actual_digest = (
                f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
            )
            if (len(payload), actual_digest) != (length, digest):
                raise ValueError(
                    f"The payload of {fields['warc-record-id']} is damaged"
                )
        page_id = fields.get("page-id")
        refers_to = fields.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "url": (
                None
                if fields["warc-target-uri"] == _NO_TARGET
                else fields["warc-target-uri"]
            ),
            "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": length,
            "payload_digest": digest.removeprefix("sha1:"),
            "payload": payload,
        }


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip(" ")
    return fields
