"""Write web archives (WARC 1.1) and read them through an index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
digest. Readers select from the index with ordinary filters and joins. The selected byte ranges are
then sorted, and nearby ranges are coalesced into one request. Archives are never scanned.
"""

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hustings.llm.groups import hash_bucket, shuffle_partitions, with_group_aggregates
from hustings.llm.storage import (
    create_file,
    open_file,
    qualify_path,
    store,
    task_file_name,
)
from hustings.llm.texts import MAX_DOC_ID, text_bytes

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
# Limits for coalescing byte ranges: the maximum gap between ranges and the maximum request size.
MAX_GAP_BYTES = 64 << 10
REQUEST_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:invalid"
_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "payload_digest": pa.string(),
    "refers_to_record": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in a new directory and return the index.

    Identical payloads of at least 100 bytes are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. Null ids sort last, and ties are broken
    by URL. Exact duplicate rows are each written, as identical records. A null ``html`` is treated
    as empty, a null URL is read back as null, and invalid URL characters are percent-encoded.
    Extra columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    directory = qualify_path(spark, directory)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    sort_key = F.struct(F.coalesce("page_id", F.lit(MAX_DOC_ID)), "name")
    df = with_group_aggregates(
        df, "digest", ["page_id", "url"], first=(F.min, sort_key)
    )
    is_large = F.length("payload") >= MIN_REVISIT_BYTES
    is_revisit = is_large & (F.col("first.name") != F.col("name"))
    records = df.withColumn("original", F.when(is_revisit, F.col("first.name"))).drop(
        "first"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            file_name = task_file_name(".warc.gz")
            entries = []
            with create_file(f"{directory}/{file_name}") as file:
                for page in chain([first_page], page_iter):
                    entry, member = _serialize_record(page, date)
                    location = {
                        "file": file_name,
                        "offset": file.tell(),
                        "length": file.write(member),
                    }
                    entries.append(entry | location)
                    if len(entries) == 10_000:
                        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                        entries = []
                    if file.tell() >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{directory}/index"
    )
    return spark.read.parquet(f"{directory}/index")


def read_records(index_df: DataFrame, directory: str) -> DataFrame:
    """Read the records for the given index rows, with all fields as stored in the archive.

    Revisits have a null ``payload``. A corrupt record or a digest mismatch fails the job.
    """
    directory = qualify_path(index_df.sparkSession, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, file_entries in groupby(entries, itemgetter("file")):
            with open_file(f"{directory}/{file_name}") as file:
                for request in coalesce_ranges(
                    map(itemgetter("offset", "length"), file_entries)
                ):
                    start = request[0][0]
                    data = file.read_at(sum(request[-1]) - start, start)
                    members = (
                        data[offset - start : offset - start + size]
                        for offset, size in request
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, members)), _RECORDS_SCHEMA
                    )

    offset_bucket = F.floor(F.col("offset") / REQUEST_BYTES)
    return (
        index_df.select("file", "offset", "length")
        .repartition(shuffle_partitions(index_df), "file", offset_bucket)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-256, resolving revisits to their responses.

    The size, digest and ``refers_to`` are null for a revisit whose response is not in ``records``.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    records = store(
        records.select(
            "page_id",
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("response"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            hash_bucket(shuffle_partitions(records), "record_id").alias("salt"),
        )
    )
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_cols)
    originals = responses.select(
        "response", F.col("page_id").alias("refers_to"), *payload_cols
    )
    # Salt the join key to avoid skew: a large share of pages may be revisits of one response.
    salted_lookup = (
        revisits.select("response", "salt")
        .distinct()
        .join(originals.distinct(), "response")
    )
    return (
        revisits.join(salted_lookup, ["response", "salt"], "left")
        .unionByName(responses, allowMissingColumns=True)
        .select("page_id", *payload_cols, "record_type", "refers_to")
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    gap: int = MAX_GAP_BYTES,
    size: int = REQUEST_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be read in one request."""
    request, end = [], math.inf
    for offset, length in ranges:
        if request and (offset - end > gap or offset + length - request[0][0] > size):
            yield request
            request = []
        request.append((offset, length))
        end = offset + length
    if request:
        yield request


def _serialize_record(page: dict[str, Any], date: str) -> tuple[dict[str, Any], bytes]:
    """Return a page's index metadata and its gzip-compressed WARC record."""

    def make_record_id(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, date + name).urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page["payload"])
    ) + (b"" if page["original"] else page["payload"])
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": make_record_id(page["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            _NO_URL if page["url"] is None else quote(page["url"], punctuation)
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["original"] and make_record_id(page["original"]),
        "WARC-Profile": page["original"] and REVISIT_PROFILE,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    fields = {name: str(value) for name, value in fields.items() if value is not None}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return _extract_metadata(fields), zlib.compress(record, level=4, wbits=_GZIP)


def _parse_record(member: bytes) -> dict[str, Any]:
    header, _, body = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record = _extract_metadata(fields)
    if record["record_type"] == "response":
        record["payload"] = body[: int(fields["Content-Length"])].partition(
            _BLANK_LINE
        )[2]
        if hashlib.sha256(record["payload"]).hexdigest() != record["payload_digest"]:
            raise ValueError(
                f"the payload of {record['record_id']} does not match its digest"
            )
    return record


def _extract_metadata(fields: dict[str, str]) -> dict[str, Any]:
    url = fields["WARC-Target-URI"]
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": None if url == _NO_URL else url,
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
    }
