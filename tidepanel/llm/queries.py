"""Queries that apply the corpus operators to the full tables in a data directory.

Each function takes `(spark, data_dir)`. The tables are `documents` (doc_id, text, lang, source),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding,
label). See the underlying operators for how nulls, ties, duplicates and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tidepanel.llm.collocations import mine_collocations
from tidepanel.llm.decontamination import ContaminationLimits, find_leaks
from tidepanel.llm.expressions import text_digest
from tidepanel.llm.jaccard import jaccard_components
from tidepanel.llm.language import fit_identifier
from tidepanel.llm.packing import pack_documents
from tidepanel.llm.secret_scan import BASE_DETECTORS, OWNERSHIP_DETECTOR, scan_secrets
from tidepanel.llm.sharding import assign_shards
from tidepanel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tidepanel.llm.vector_dedup import link_vectors
from tidepanel.llm.vector_search import build_index, search
from tidepanel.llm.vectors import is_searchable
from tidepanel.llm.warc_reader import (
    header_field,
    read_index,
    read_records,
    with_originals,
)
from tidepanel.llm.warc_writer import PAGE_ID_FIELD, write_packages
from tidepanel.scaling.tasks import create_local_dataframe
from tidepanel.scaling.workspace import make_scratch_path
from tidepanel.sources.tables import read_table

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, co-locating duplicates. Null text is empty."""
    text = coalesce("text", lit(""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    sharded = assign_shards(
        doc_stats, 8, size=col("size"), group=col("digest"), within_group=col("doc_id")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, width=3, threshold=0.9, count_links=False)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences, with no duplicate source or text in a sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), capacity=1024)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each document as a repository owned by its source.

    A span covers the full match, so for an assignment it includes the variable name.
    """
    kinds = lit([detector.kind for detector in (*BASE_DETECTORS, OWNERSHIP_DETECTOR)])

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def to_span(finding: Column) -> Column:
        return struct(
            finding["match_start"].alias("start"),
            array_position(kinds, finding["kind"]).alias("rank"),
            finding["kind"].alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        span_strings = transform(
            sort_array(transform(findings, to_span)),
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(span_strings, ",")

    base_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OWNERSHIP_DETECTOR.kind
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in BASE_DETECTORS),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        array_join("findings.verdict", ",").alias("verdicts"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the 20% `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    prediction = fit_identifier(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vec_id divisible by 50, return the top five other vectors by integer inner product.

    Each component x is first quantized to floor(256 * x).
    """
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", when(is_searchable(col("embedding")), quantized).alias("embedding")
    )
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages in the shared scratch directory and read them back.

    A corrupt record produces a row with `error` set, as does each revisit record that refers to it.
    """
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(pages, make_scratch_path(spark, "web-archives"))
    records = read_records(read_index(packages)).select(
        header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
        "error",
    )
    is_orphan = col("original").isNull()
    return with_originals(records, "page_id", "payload_bytes", "payload_digest").select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
        coalesce("error", when(is_orphan, "the revisited record is damaged")).alias(
            "error"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram or full-text match with a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items, ContaminationLimits(words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations seen at least ten times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and are linked by a cosine similarity of at least 0.98."""
    links = link_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)
    return links.rows.withColumn("audited_recall", lit(links.recall))
