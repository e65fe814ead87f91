"""Write web pages as WARC 1.1 records in ZIP packages with a CDXJ index, using the WACZ layout."""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha1,
    split,
    struct,
    when,
)

from tidepanel.llm.url_filter import url_host
from tidepanel.llm.zip_ranges import locate
from tidepanel.scaling.joins import attach
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin
from tidepanel.sources.filesystem import Folder

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
    package_bytes: int = 256 * 2**20,
    compression_level: int = 1,
) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) into new packages in `folder`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest
    page_id is written as the response and the others as revisits of it. A null html becomes an
    empty payload, and a null url becomes a URN. Long pages are not truncated, duplicate rows are
    all written, other columns are ignored, and empty input produces no packages.

    Returns the URI of each `package` with its `n_records`. A package is only visible once complete,
    and task retries overwrite the same packages, so losing an executor does not duplicate records.
    """
    captured_at = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    uri_prefix = f"{Folder(pages.sparkSession, folder).uri().rstrip('/')}/{uuid.uuid4().hex[:12]}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (key.as_py(), url.as_py(), _gzip_record(record.as_py(), compression_level))
            for batch in batches
            for key, url, record in zip(*batch.columns)
        )
        for package_num, first_record in enumerate(records):
            uri = f"{uri_prefix}-{TaskContext.get().partitionId():06d}-{package_num:04d}.wacz"
            count = _write_package(
                uri, itertools.chain([first_record], records), package_bytes
            )
            yield pa.record_batch({"package": [uri], "n_records": [count]})

    # Sort so that a retried task writes the same packages.
    sorted_pages = _with_responses(pages, revisit_bytes).sortWithinPartitions(
        "page_id", "url", "digest"
    )
    records = sorted_pages.select(
        _index_key(captured_at), "url", _build_record(captured_at)
    )
    return pin(
        records.mapInArrow(
            pickle_by_value(write_partition), "package string, n_records long"
        )
    )


def _with_responses(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add `response`: the page_id and url that a revisit refers to, or null for other pages."""
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce(nullif("url", lit("")), concat_ws(":", lit("urn:page"), "page_id"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    duplicates = pin(
        hashed_pages.filter(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = ~col("response.page_id").eqNullSafe(col("page_id"))
    return attach(
        hashed_pages, duplicates, ["digest"], spread_by=["page_id"], how="left"
    ).withColumn("response", when(is_revisit, col("response")))


def _build_record(captured_at: datetime) -> Column:
    response = col("response")
    payload = col("payload")
    is_revisit = response.isNotNull()
    http_headers = format_string(_HTTP_HEADERS, length(payload))
    body = when(is_revisit, lit(b"")).otherwise(payload)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    response_id = _record_id(response["page_id"], response["url"], date)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, response_id),
        "WARC-Refers-To-Target-URI": response["url"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(b"\r\n\r\n")).alias("record")


def _record_id(page_id: Column, url: Column, date: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(" ", page_id, url, "digest", lit(date)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _index_key(captured_at: datetime) -> Column:
    """Build the CDXJ line prefix: the SURT-style URL (host reversed) and the timestamp."""
    url = col("url")
    reversed_host = array_join(reverse(split(url_host(url), r"\.")), ",")
    path_and_query = lower(regexp_extract(url, r"://[^/?#]*([^#]*)", 1))
    key = regexp_replace(concat(reversed_host, lit(")"), path_and_query), r"\s", "")
    return concat(key, lit(f" {captured_at:%Y%m%d%H%M%S}")).alias("key")


def _gzip_record(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def _write_package(
    uri: str, records: Iterable[tuple[str, str, bytes]], package_bytes: int
) -> int:
    """Write records until they and their index (sorted in memory) reach `package_bytes`."""
    filesystem, path = locate(uri)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    index_lines = []
    archive_bytes = 0
    index_bytes = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(temp_path) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for key, url, data in records:
                entry = {
                    "url": url,
                    "mime": "text/html",
                    "offset": archive_bytes,
                    "length": len(data),
                    "filename": _ARCHIVE.removeprefix("archive/"),
                }
                index_lines.append(f"{key} {json.dumps(entry)}\n".encode())
                index_bytes += len(index_lines[-1])
                archive_bytes += archive.write(data)
                checksum.update(data)
                if archive_bytes + index_bytes >= package_bytes:
                    break
        index = b"".join(sorted(index_lines))
        package.writestr(_INDEX, index)
        resources = [
            _resource_descriptor(_ARCHIVE, checksum.hexdigest(), archive_bytes),
            _resource_descriptor(
                _INDEX, hashlib.sha256(index).hexdigest(), index_bytes
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    filesystem.move(temp_path, path)
    return len(index_lines)


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
