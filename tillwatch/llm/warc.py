"""Read and write WARC web archives, with each task processing one file at a time.

Spark has no data source for a stream of gzip members, so tasks open the files through PyArrow,
which supports mounted filesystems, HDFS, S3, Google Cloud Storage and Azure. Files are streamed
rather than loaded fully into memory.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.relational import skew_aware_left_join
from tillwatch.llm.warc_records import (
    Record,
    WarcError,
    parse_digest,
    pack_record,
    read_records,
)
from tillwatch.sources import folders
from tillwatch.workspace import materialize_to_parquet

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BYTES_PER_BATCH = 2**23
_BYTES_PER_HEADER = 2**10

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, page_id long, refers_to long, url string,"
    " payload binary, payload_bytes long, payload_digest string, headers map<string, string>,"
    " problem string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as WARC files and return a ``(file, records)`` manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ID is stored in full and the others become revisit records. Null HTML becomes an empty payload, a
    null URL omits the URI header, and pages with a null ID are always stored in full. Duplicate rows
    each get a record; other columns are ignored.

    Files are renamed into place once complete, so task retries are idempotent. ``manifest`` is
    written last. Raises :class:`FileExistsError` if the directory already contains archives.
    """
    spark = pages.sparkSession
    output_dir = folders.qualify_path(spark, path)
    if folders.count_matches(spark, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{path} already holds archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        filesystem, fs_path = _resolve_filesystem(output_dir)
        temp_path = f"{fs_path}/.{filename}.{uuid.uuid4().hex}"
        filesystem.create_dir(fs_path)
        with filesystem.open_output_stream(temp_path, None, _BYTES_PER_BATCH) as sink:
            num_records = sum(
                sink.write(_serialize_page(page, warc_date)) > 0
                for page in chain([first_row], rows)
            )
        filesystem.move(temp_path, f"{fs_path}/{filename}")
        yield pa.record_batch({"file": [filename], "records": [num_records]})

    schema = "file string, records long"
    manifest = _with_revisit_references(pages, min_revisit_bytes).mapInArrow(
        write_partition, schema
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(schema).parquet(f"{output_dir}/manifest")


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``.warc.gz`` files at ``path`` as one row per record, verifying framing and digests.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload, even for revisit
    records that only reference it. Corrupt records raise :class:`WarcError` if ``strict``; otherwise
    they produce a row with ``problem`` set and reading continues. A directory without archives
    returns no rows.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file in (name for batch in batches for name in batch["path"].to_pylist()):
            filesystem, fs_path = _resolve_filesystem(file)
            with filesystem.open_input_file(fs_path) as source:
                for record in read_records(io.BufferedReader(source, _BYTES_PER_BATCH)):
                    if record.problem and strict:
                        raise WarcError(
                            f"{file} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(file, record))
                    batch_bytes += len(record.payload or b"") + _BYTES_PER_HEADER
                    if batch_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_files, schema)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, the original page ID for each revisit. Aggregates only IDs and digests."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    digests = materialize_to_parquet(
        rows.where(can_deduplicate).select("page_id", "digest")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("uses")
    )
    revisits = skew_aware_left_join(
        digests, materialize_to_parquet(originals.where(F.col("uses") > 1)), "digest"
    )
    revisits = revisits.where(F.col("page_id") > F.col("refers_to")).distinct()
    return rows.join(materialize_to_parquet(revisits), ["page_id", "digest"], "left")


def _serialize_page(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{warc_date}/{page_id}/{page['digest'].hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["refers_to"])
        headers["WARC-Refers-To-Page-ID"] = page["refers_to"]
    http_head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return pack_record(
        headers, http_head.encode() + (b"" if is_revisit else page["payload"])
    )


def _record_to_row(file: str, record: Record) -> dict:
    headers = record.headers
    row = {
        "file": file,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int(headers.get("warc-page-id", "")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id", "")),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "problem": record.problem,
    }
    if record.problem:
        return row
    if row["record_type"] == "revisit":
        row["payload_bytes"] = _parse_int(record.http_headers.get("content-length", ""))
        if (digest := headers.get("warc-payload-digest", "")).startswith("sha256:"):
            row["payload_digest"] = parse_digest(digest)[1].hex()
    else:
        row["payload"], row["payload_bytes"] = record.payload, len(record.payload)
        row["payload_digest"] = hashlib.sha256(record.payload).hexdigest()
    return row


def _parse_int(text: str) -> int | None:
    return int(text) if text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
