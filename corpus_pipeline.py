"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All but the last preserve the input columns, whatever their
names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tidepanel.llm.decontamination import remove_leaks
from tidepanel.llm.jaccard import drop_near_duplicates
from tidepanel.llm.language import drop_rejected, fit_identifier
from tidepanel.llm.packing import pack_documents
from tidepanel.llm.secret_scan import redact_secrets
from tidepanel.scaling.workspace import make_scratch_path
from tidepanel.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from labels.

    Null and empty texts are dropped. Unlabelled rows are classified like any other, and duplicate
    rows get the same result. If no row has a label, every text containing a letter is kept.
    """
    return drop_rejected(docs, fit_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each near-duplicate cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Duplicate rows are reduced to one. Rows with no words or a null doc_id are never linked and
    are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that are mostly contaminated.

    A document with exactly half of its words contaminated is kept. Null and empty texts pass
    through unchanged, and duplicate rows are edited identically. An empty benchmark is a no-op.
    """
    return _apply_text_transform(
        docs, partial(remove_leaks, items=read_table(spark, sf_dir, "benchmark"))
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials except widely copied examples. No documents are dropped.

    Owners are counted after deduplication, so an example that appears only in copies of one document
    is also redacted. Null and empty texts pass through unchanged, and duplicate rows count once.
    """
    return _apply_text_transform(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-word sequences, returning one row per document piece.

    Longer texts are split, and a null or empty text yields only its end token. Duplicate rows are
    each packed, a null source never conflicts, and ties are broken by the smaller doc_id.
    """
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to shared scratch storage."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            posixpath.join(scratch_dir, f"{name}.parquet")
        )
        docs = read_table(spark, scratch_dir, name)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and adjust `n_chars`, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    transformed_df = transform(docs.withColumn("n_chars", n_chars - text_length))
    return transformed_df.withColumn("n_chars", n_chars + text_length)
