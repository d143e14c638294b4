"""Reading and writing web archives in the Zstandard WARC format (``.warc.zst``)."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.batches import slice_batches
from crewledger.llm.columns import sanitize_text
from crewledger.llm.warc_format import (
    InvalidRecord,
    format_record,
    labelled_digest,
    parse_record,
    read_frames,
    write_frames,
)
from crewledger.operators.joins import join_salted
from crewledger.runtime import freeze, get_shuffle_partitions
from crewledger.sources.files import Folder

PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 1 << 22


def read_warc(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 30,
    stream_above: int = 1 << 25,
) -> DataFrame:
    """Read every ``*.warc.zst`` file in a folder into a DataFrame with one row per record.

    The columns are ``path``, ``offset`` and ``frame_bytes`` (the frame location), ``headers``
    (keyed by lower-case name), ``payload`` (without HTTP headers) and ``error``, plus
    ``record_type``, ``record_id``, ``url`` and ``refers_to``, extracted from the headers.

    Checksums, version, required headers, lengths and digests are validated. A record that is
    invalid or decompresses to more than ``max_record_bytes`` produces a row with only its location
    and an ``error``; subsequent records are still read. An empty file or folder produces no rows.

    Spark loads files of up to ``stream_above`` bytes directly. Larger files are streamed through
    PyArrow's file systems, so a task holds only a few of their records in memory at a time.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            for file in batch.to_pylist():
                with _open(file["path"], file["content"]) as stream:
                    yield from _read_file(
                        stream, file["path"], file["length"], max_record_bytes
                    )

    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.zst")
    sources_df = files_df.where(F.col("length") <= stream_above).select(
        "path", "length", "content"
    )
    large_files_df = files_df.where(F.col("length") > stream_above).select(
        "path", "length"
    )
    if not large_files_df.isEmpty():
        repartitioned_df = large_files_df.repartition(
            get_shuffle_partitions(spark), "path"
        )
        sources_df = sources_df.unionByName(repartitioned_df, allowMissingColumns=True)
    headers = F.col("headers")
    return sources_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "refers_to": headers["warc-refers-to"],
        }
    )


def write_warc(
    pages_df: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return the record count.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response record and the others as revisit records. Each task commits one file
    atomically under a deterministic name, so retries neither lose nor duplicate records.

    Every row produces one record, regardless of size; duplicates of a response's row are also
    responses. Null html is written as empty, and a null or empty url as ``about:blank``. A null id
    is omitted from the headers and ranks lowest. Empty input produces an empty folder. Other
    columns are ignored.
    """
    target = Folder(pages_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    target.create()
    uri = target.uri
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.pending"
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as file:
            count = write_frames(
                file,
                (_serialize_page(row, date) for row in chain([first_row], rows)),
                level,
            )
        fs.move(
            temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        )
        yield pa.record_batch({"records": [count]})

    payloads_df = pages_df.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = freeze(
        payloads_df.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    counts_df = join_salted(payloads_df, originals_df, ["digest"]).mapInArrow(
        write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(page_id: object) -> str:
        name = f"{date}/{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    url = _UNSAFE_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = quote(str(page["page_id"]))
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _open(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _read_file(
    file: BinaryIO, path: str, size: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for start, end, content in read_frames(file, size, max_bytes):
        rows.append(
            {
                "path": path,
                "offset": start,
                "frame_bytes": end - start,
                **_parse_record_fields(content),
            }
        )
        buffered_bytes += len(path) + (
            len(content) if isinstance(content, bytes) else 0
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_record_fields(content: bytes | InvalidRecord) -> dict:
    if isinstance(content, InvalidRecord):
        return {"error": str(content)}
    try:
        headers, payload = parse_record(content)
    except InvalidRecord as error:
        return {"error": str(error)}
    return {"headers": headers, "payload": payload}
