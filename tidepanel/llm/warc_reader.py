"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

A package stores its WARC files without ZIP compression, alongside CDXJ indexes that give each
record's byte range. `read_index` loads the directories and indexes into a DataFrame, which can be
filtered by URL or time, and `read_records` fetches only the selected ranges. Large packages and
large uncompressed indexes are split across tasks. Packages are opened through PyArrow's file
systems (local, HDFS, S3, GCS and Azure).

Corrupt data produces a row with an `error` and never fails the job. I/O errors and missing files
do fail it.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    inline_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    try_add,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepanel.llm.zip_ranges import (
    STORED,
    CorruptArchiveError,
    Member,
    read_directory_entries,
    inflate,
    read_member_lines,
    open_package,
)
from tidepanel.scaling.joins import attach
from tidepanel.scaling.tasks import pickle_by_value
from tidepanel.scaling.workspace import pin
from tidepanel.sources.filesystem import literal_path

SPLIT_BYTES = 32 * 2**20

_INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
_INDEX_LINE_PATTERN = r"^\S+ (\d+) (\{.*)"
_INDEX_HEADERS = (b"!meta ", b"!OpenWayback-CDXJ ")
_INDEX_FIELDS_SCHEMA = (
    "url string, mime string, filename string, offset string, length string"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
# Records at most _GAP_BYTES apart are coalesced into reads of about _READ_BYTES.
_GAP_BYTES, _READ_BYTES = 2**16, 4 * 2**20
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES, _RECORD_BYTES = 2**20, 2**30
_BLANK_LINE = b"\r\n\r\n"


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.wacz` and `.zip` files in `folder` as a `package` column of URIs."""
    files = spark.read.load(
        literal_path(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{wacz,zip}",
    )
    return files.select(col("_metadata.file_path").alias("package"))


def read_members(packages: DataFrame) -> DataFrame:
    """List ZIP members (name, method, start, size, error) of each distinct, non-null `package`."""

    def list_members(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with open_package(row["package"]) as file:
                try:
                    yield from (
                        row | member._asdict()
                        for member in read_directory_entries(file)
                    )
                except CorruptArchiveError as exc:
                    yield row | {"error": str(exc)}

    distinct_packages = _spread(
        packages.select("package").dropna(), "package"
    ).distinct()
    schema = (
        "package string, name string, method int, start long, size long, error string"
    )
    return _map_rows(distinct_packages, list_members, schema)


def read_index(packages: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per index line: package, url, timestamp, mime, start, size and error.

    `start` and `size` give the record's byte range in the package. Corrupt packages, packages with
    WARC files but no index, and lines that do not resolve to a stored member produce a row with an
    `error` instead.
    """
    members = pin(read_members(packages))
    is_index = coalesce(col("name").rlike(_INDEX_NAME_PATTERN), lit(False))
    is_unindexed = bool_or(col("name").rlike(r"\.warc(\.gz)?$")) & ~bool_or(is_index)
    package_errors = (
        members.groupBy("package")
        .agg(coalesce(F.max("error"), when(is_unindexed, "no index")).alias("error"))
        .dropna()
    )
    archives = pin(
        members.where(col("method") == STORED)
        .groupBy("package", regexp_replace("name", "^archive/", "").alias("filename"))
        .agg(F.max(struct("start", "size")).alias("archive"))
    )

    entry = from_json(
        regexp_extract("line", _INDEX_LINE_PATTERN, 2), _INDEX_FIELDS_SCHEMA
    )
    entries = (
        _read_index_lines(members.where(is_index), split_bytes)
        .select(
            "package",
            regexp_extract("line", _INDEX_LINE_PATTERN, 1).alias("timestamp"),
            "error",
            inline_outer(array(entry)),
        )
        .withColumn("filename", regexp_replace("filename", "^archive/", ""))
    )
    offset = col("offset").try_cast("long")
    size = col("length").try_cast("long")
    in_bounds = (
        (offset >= 0) & (size > 0) & (try_add(offset, size) <= col("archive.size"))
    )
    range_error = when(in_bounds, None).otherwise(
        "the index line points at no stored member"
    )
    return (
        attach(
            entries, archives, ["package", "filename"], spread_by=["offset"], how="left"
        )
        .select(
            "package",
            "url",
            "timestamp",
            "mime",
            when(in_bounds, col("archive.start") + offset).alias("start"),
            when(in_bounds, size).alias("size"),
            coalesce("error", range_error).alias("error"),
        )
        .unionByName(package_errors, allowMissingColumns=True)
    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the WARC record for each row of `read_index` output, which may be filtered first.

    Returns package, start, record_type, record_id, url, refers_to, payload_digest (as declared),
    `headers` (see `header_field`), `http_headers`, `payload` (as transferred) and `error`.
    """

    def fetch_records(rows: Iterable[dict]) -> Iterator[dict]:
        for package, package_ranges in itertools.groupby(
            rows, key=lambda row: row["package"]
        ):
            with open_package(package) as file:
                for range_group in _coalesce_ranges(package_ranges):
                    yield from _fetched(file, range_group)

    ranges = index.select("package", "start", "size", "error").dropna(subset="package")
    ranges = _spread(ranges, "package", expr(f"start DIV {split_bytes}"))
    schema = (
        "package string, start long, headers string, http_headers string, payload binary, "
        "error string"
    )
    return _map_rows(
        ranges.sortWithinPartitions("package", "start"), fetch_records, schema
    ).select(
        "package",
        "start",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Payload-Digest").alias("payload_digest"),
        "headers",
        "http_headers",
        "payload",
        "error",
    )


def header_field(name: str, headers: Column | str = "headers") -> Column:
    """Extract a header value by case-insensitive name, or null if it is absent."""
    pattern = rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r]*)"
    return get(regexp_extract_all(headers, lit(pattern), 1), 0)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the record each revisit refers to.

    Other records get their own values. The struct is null if the referenced record is not in
    `records`. The input is materialized, so drop the payload first unless it is in `columns`.
    """
    records = pin(records)
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = pin(
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(struct(*columns)).alias("original"))
    )
    original = when(col("record_type") == "revisit", col("original"))
    joined = attach(
        records, originals, ["refers_to"], spread_by=["record_id"], how="left"
    )
    return joined.withColumn("original", original.otherwise(struct(*columns)))


def _read_index_lines(indexes: DataFrame, split_bytes: int) -> DataFrame:
    def read_lines(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            member = Member(*(row[name] for name in Member._fields))
            split_end = row["first"] + split_bytes if row["plain"] else math.inf
            with open_package(row["package"]) as file:
                try:
                    for line in read_member_lines(
                        file, member, row["first"], split_end
                    ):
                        if line.strip() and not line.startswith(_INDEX_HEADERS):
                            yield {
                                "package": row["package"],
                                "line": line.decode(errors="replace"),
                            }
                except CorruptArchiveError as exc:
                    yield {"package": row["package"], "error": str(exc)}

    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    split_starts = sequence(
        lit(0), when(is_splittable, col("size")).otherwise(0), lit(split_bytes)
    )
    splits = indexes.withColumn("plain", is_splittable).withColumn(
        "first", explode(split_starts)
    )
    schema = "package string, line string, error string"
    return _map_rows(_spread(splits, "package", "name", "first"), read_lines, schema)


def _coalesce_ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby byte ranges so each group needs one read. Rows must be sorted by start."""
    group: list[dict] = []
    for row in rows:
        if row["error"]:
            yield [row]
            continue
        if group and (
            row["start"] > group[-1]["start"] + group[-1]["size"] + _GAP_BYTES
            or row["start"] > group[0]["start"] + _READ_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _fetched(file: pa.NativeFile, ranges: list[dict]) -> Iterator[dict]:
    if ranges[0]["error"]:
        yield ranges[0]
        return
    base = ranges[0]["start"]
    data = file.read_at(max(row["start"] + row["size"] for row in ranges) - base, base)
    for row in ranges:
        try:
            yield row | _parse_record(
                data[row["start"] - base : row["start"] - base + row["size"]]
            )
        except CorruptArchiveError as exc:
            yield row | {"error": str(exc)}


def _parse_record(data: bytes) -> dict:
    """Parse one WARC record, limiting decompression to the length its headers declare."""
    chunks = inflate([data]) if data.startswith(b"\x1f\x8b") else iter([data])
    headers, _, body = _read_more_than(chunks, _HEADER_BYTES).partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH_PATTERN.search(headers)
    if not headers.startswith(b"WARC/") or not length_match:
        raise CorruptArchiveError("no complete WARC record")
    if (length := int(length_match[1])) > _RECORD_BYTES:
        raise CorruptArchiveError("the record is too large for one row")
    body += _read_more_than(chunks, length + len(_BLANK_LINE) - len(body))
    if len(body) < length:
        raise CorruptArchiveError("no complete WARC record")
    if not _BLANK_LINE.startswith(body[length:]):
        raise CorruptArchiveError("data beyond the record's declared end")
    record = {"headers": headers.decode(errors="replace"), "payload": body[:length]}
    if _HTTP_CONTENT_TYPE_PATTERN.search(headers):
        http_headers, _, record["payload"] = record["payload"].partition(_BLANK_LINE)
        record["http_headers"] = http_headers.decode("latin-1")
    return record


def _read_more_than(chunks: Iterator[bytes], size: int) -> bytes:
    """Concatenate chunks until more than `size` bytes are read or the iterator is exhausted."""
    buffer = []
    while size >= 0 and (chunk := next(chunks, None)) is not None:
        buffer.append(chunk)
        size -= len(chunk)
    return b"".join(buffer)


def _spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small, I/O-heavy rows with an explicit count to prevent AQE coalescing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _map_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, emitting batches of bounded byte size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(pickle_by_value(map_partition), schema)
