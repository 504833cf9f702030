"""Write pages to WARC 1.1 archives, and read archives back with digest verification.

An archive is a series of gzip members, one per record. Each task streams entire archives, one
record at a time. Tasks access the folder through ``pyarrow.fs``, so it must be on storage shared
by all executors.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revloom.llm.batches import SLICE_BYTES, map_slices
from revloom.operators.skew import join_dimension, repartition_if_small
from revloom.sources.storage import full_uri, is_folder, pin

MANIFEST_SCHEMA = "archive string, records long"
RECORDS_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, refers_to_record string, "
    "page_id long, url string, payload binary, problem string"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_READ_BYTES = 2**16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _build_gzip_member(page: dict, captured_at: str) -> bytes:
    """Serialise a page as a gzipped record. Revisits keep the HTTP header and omit the payload."""
    payload = page["payload"]
    digest = page["digest"]
    is_revisit = page["original"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += (
        b"Content-Length: %d" % len(payload)
        + _DOUBLE_CRLF
        + (b"" if is_revisit else payload)
    )
    url = _UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Refers-To": (
            _make_record_id(page["original"], digest) if is_revisit else None
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + _DOUBLE_CRLF
    return gzip.compress(record, compresslevel=4, mtime=0)


def _skip_to_signature(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip signature and return the buffered bytes from there."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_SIGNATURE) :] + chunk
        if (position := buffer.find(_GZIP_SIGNATURE)) >= 0:
            return buffer[position:]
    return b""


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and content. Content is None for each corrupt byte range."""
    pending, is_recovering = b"", False
    while pending := pending or stream.read(_READ_BYTES):
        start = stream.tell() - len(pending)
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        with suppress(zlib.error):
            while not decompressor.eof and (
                pending := pending or stream.read(_READ_BYTES)
            ):
                chunks.append(decompressor.decompress(pending))
                pending = decompressor.unused_data
        if decompressor.eof:
            yield start, b"".join(chunks)
        elif not is_recovering:
            yield start, None
        if is_recovering := not decompressor.eof:
            pending = _skip_to_signature(stream, start + 1)


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, _, expected = fields[name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        encoded_digests = digest.hex().upper(), b32encode(digest).decode().rstrip("=")
        if expected.upper().rstrip("=") not in encoded_digests:
            raise ValueError(f"{name} does not match")


def _parse_record(member: bytes | None) -> dict:
    if member is None:
        raise ValueError("the gzip member is damaged or cut off")
    header, _, body = member.partition(_DOUBLE_CRLF)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t\r\n") for name, _, value in split_lines}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdigit():
        raise ValueError("the member is not a WARC record")
    if body[int(length) :] != _DOUBLE_CRLF:
        raise ValueError("content-length does not frame the record")
    payload = body[: int(length)]
    record_type = fields.get("warc-type")
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_DOUBLE_CRLF)[2]
    if record_type != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "payload": None if record_type == "revisit" else payload,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order. Invalid records have only ``offset`` and ``problem``."""
    for offset, member in _iter_gzip_members(stream):
        try:
            yield {"offset": offset, **_parse_record(member)}
        except ValueError as error:
            yield {"offset": offset, "problem": str(error)}


def _read_archive(uri: str, expected_count: int | None) -> Iterator[dict]:
    """Yield an archive's records, then an error row if all are valid but the count is wrong."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    record_count, all_valid = 0, True
    with filesystem.open_input_file(path) as stream:
        for record in read_records(stream):
            record_count, all_valid = (
                record_count + 1,
                all_valid and "problem" not in record,
            )
            yield record
        if all_valid and expected_count not in (None, record_count):
            yield {
                "offset": stream.tell(),
                "problem": f"found {record_count} of {expected_count} listed records",
            }


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Open a stream to a temporary file that is renamed to ``uri`` once the write succeeds."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{path}.open", None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    filesystem.move(f"{path}.open", path)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row to archives in a new ``folder`` and return their manifest.

    The payload is ``html`` in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` gets a response record and the others get revisits. Each
    task attempt writes its own files and the manifest lists only those from committed attempts, so
    an executor failure neither drops nor duplicates records.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty ``url`` is
    written as ``about:blank``; spaces and control characters in URLs are percent-encoded. Duplicate
    rows produce duplicate records, all responses if they share the smallest id. Null ids sort last.
    Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    root_uri = full_uri(spark, folder)
    hashed_pages = repartition_if_small(
        pages.select("page_id", "url", payload.alias("payload")), "page_id"
    )
    hashed_pages = hashed_pages.withColumn("digest", F.sha2("payload", 256))
    originals = pin(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    pages_to_write = join_dimension(hashed_pages, originals, "digest")
    pages_to_write = pages_to_write.withColumn(
        "original", F.nullif("original", "page_id")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            archive_uri = f"{root_uri}/{uuid4().hex}.warc.gz"
            record_count = 0
            bytes_written = 0
            with _open_atomic_write(archive_uri) as stream:
                for page in chain([first_row], rows):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written
                        + stream.write(_build_gzip_member(page, captured_at)),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [archive_uri], "records": [record_count]})

    map_slices(
        pages_to_write, "payload", write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` URIs in a folder's manifest, falling back to its ``*.warc.gz`` files."""
    if is_folder(spark, f"{folder}/manifest"):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder, pathGlobFilter="*.warc.gz").select(
        F.col("path").alias("archive")
    )


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the listed archives into one row per record. Revisits have a null ``payload``.

    Corrupt data, invalid framing, a digest mismatch or a record count that differs from the
    manifest fails the read. If ``strict`` is false, the error is reported in a row's ``problem``
    column instead, and reading resumes at the next valid gzip member.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def iter_records(entries: Iterable[dict]) -> Iterator[dict]:
        for entry in entries:
            uri = entry["archive"]
            for record in _read_archive(uri, entry.get("records")):
                if strict and "problem" in record:
                    raise ValueError(
                        f"{uri} at byte {record['offset']}: {record['problem']}"
                    )
                yield {"archive": uri, **record}

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in iter_records(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        ):
            rows.append(record)
            buffered_bytes += len(record["archive"]) + len(record.get("payload") or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    partitioned_archives = archives.repartitionByRange(
        max(archives.count(), 1), "archive"
    )
    return partitioned_archives.mapInArrow(read_partition, RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These columns are null if the response is not in ``records``. The input is scanned four times,
    so it is best persisted first. Only referenced responses take part in the join.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_key = "refers_to_record"
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.select("record_id", "page_id", *columns).toDF(
        join_key, "refers_to", *columns
    )
    referenced = join_dimension(
        responses, pin(revisits.select(join_key).distinct()), join_key, "left_semi"
    )
    resolved = join_dimension(
        revisits.drop(*columns), referenced.dropDuplicates([join_key]), join_key
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
