"""Detect credentials and distinguish live secrets from examples by how widely they occur.

A key from a tutorial appears in many repositories across many owners, whereas a leaked key belongs
to one owner. Candidates are therefore hashed, and the distinct repositories and owners of each hash
are counted over the whole corpus. No checkpoint stores a secret in plaintext, and only DataFrame
functions run on the executors.

Every finding gets one of these verdicts:

- `example`: found across at least `example_owners` owners and `example_repositories` repositories;
- `live`: looks random and has a single owner;
- `shared`: looks random and has a few owners;
- `weak`: neither widespread nor random, such as a password made of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidepanel.llm.expressions import wrap_row_in_struct, replace_spans, text_digest
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin


class Detector(NamedTuple):
    """A regex whose capture `group`, which must end the match, is a candidate if `accept` matches it."""

    kind: str
    pattern: str
    group: int = 0
    accept: str = "."


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        accept=".{6}",
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Prone to false positives, so a match counts only if it is live and no other finding covers it.
OWNERSHIP_DETECTOR = Detector(
    "owned", r"[\w+-]{20,}", accept=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
)

_DETECTORS = (*BASE_DETECTORS, OWNERSHIP_DETECTOR)
# Any text that matches a detector also matches one of these much cheaper prefilters.
_ASSIGNMENT_PREFILTER = r"""[:=](?<=(?i:password|passwd|secret|token|key|["'\x20]).)"""
_LONG_WORD_PREFILTER = r"[^\w+-][\w+-]{20}"
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|your|xxxx"
_MIN_DISTINCT_CHARS = 8


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership column names, and the thresholds for classifying a secret as an example.

    Repository names are scoped to their owner. Null counts as an ordinary owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return (doc_id, findings) for each row of `docs` (doc_id, text and the ownership columns).

    A finding has `start` and `end` in code points, `byte_start` and `byte_end`, `kind`, `verdict`,
    `n_owners` and `n_repositories`. These offsets cover the secret itself; `match_start` is the
    start of the full match, which for an assignment includes the variable name. Matches of the same
    kind are leftmost and non-overlapping.

    Findings are sorted by start, then by detector order. Null or empty texts have no findings, and
    texts of any length are scanned in full. Duplicate rows do not inflate the ownership counts,
    other columns are ignored, and an empty input returns no rows.
    """
    keyed_docs = docs.select("doc_id", _row_key())
    return _with_findings(keyed_docs, docs, ownership).select("doc_id", "findings")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace all findings except examples with `marker`, keeping every row and column of `docs`.

    Texts that do not match the prefilter, including null and empty ones, pass through without a
    shuffle. Only the remaining rows are joined to the findings.
    """
    candidate_docs = wrap_row_in_struct(
        docs.filter(_matches_prefilter()), "doc_id", _row_key()
    )
    scanned = _with_findings(candidate_docs, docs, ownership)
    to_redact = F.filter("findings", lambda finding: finding["verdict"] != "example")
    text = replace_spans(
        col("row.text"), to_redact["byte_start"], to_redact["byte_end"], marker
    )
    redacted = scanned.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return docs.filter(~_matches_prefilter()).union(redacted)


def _matches_prefilter() -> Column:
    """Return a non-null predicate that is true for a superset of the texts any detector matches."""
    text = concat_ws("", lit(" "), "text")
    return text.rlike(_ASSIGNMENT_PREFILTER) | text.rlike(_LONG_WORD_PREFILTER)


def _row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same doc_id."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def _with_findings(
    keyed_docs: DataFrame, docs: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    candidates = pin(_extract_candidates(docs.filter(_matches_prefilter()), ownership))
    with_counts = attach(
        candidates,
        _count_owners_and_repos(candidates),
        ["secret"],
        spread_by=["row_key"],
    )
    n_owners = col("n_owners")
    is_example = (n_owners >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "weak")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    is_base = col("kind") != OWNERSHIP_DETECTOR.kind
    running_window = Window.partitionBy("row_key").orderBy("start", "rank")
    max_base_end = coalesce(
        F.max(when(is_base, col("end"))).over(running_window), lit(0)
    )
    finding = struct(
        *"start rank end byte_start byte_end kind verdict n_owners n_repositories".split(),
        "match_start",
    )
    sorted_findings = transform(
        sort_array(collect_set(finding)), lambda x: x.dropFields("rank")
    )
    findings = pin(
        with_counts.withColumns(
            {"verdict": verdict, "uncovered": col("end") > max_base_end}
        )
        .filter(is_base | (col("uncovered") & (col("verdict") == "live")))
        .groupBy("row_key")
        .agg(sorted_findings.alias("findings"))
    )
    return attach(
        keyed_docs, findings, ["row_key"], spread_by=["doc_id"], how="left"
    ).withColumn("findings", coalesce("findings", array()))


def _extract_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per accepted match, with its offsets and the hash of its value as `secret`.

    Splitting a text on its matches yields the gaps between them, so a running sum of lengths
    gives all match offsets in linear time.
    """
    text, value = col("text"), col("value")
    detector_matches = [
        struct(
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            lit(detector.pattern).alias("pattern"),
            lit(detector.accept).alias("accept"),
            regexp_extract_all(text, lit(detector.pattern), detector.group).alias(
                "values"
            ),
        )
        for rank, detector in enumerate(_DETECTORS)
    ]
    ownership_cols = col(ownership.owner).alias("owner"), col(
        ownership.repository
    ).alias("repository")
    matched = docs.select(
        _row_key(), *ownership_cols, text, inline(array(*detector_matches))
    ).filter(exists("values", lambda candidate: regexp_like(candidate, col("accept"))))
    segments = arrays_zip(
        split(text, col("pattern")).alias("gap"),
        regexp_extract_all(text, col("pattern"), 0).alias("whole"),
        col("values").alias("value"),
    )
    scan_keys = ["row_key", "owner", "repository", "rank", "kind"]
    segment_text = concat("step.gap", "step.whole")
    running_window = (
        Window.partitionBy(*scan_keys)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matched.select(
            *scan_keys, "accept", posexplode(segments).alias("number", "step")
        )
        .withColumn("value", col("step.value"))
        .filter(value.isNotNull())
        .select(
            *scan_keys,
            "number",
            length(segment_text).alias("characters"),
            octet_length(segment_text).alias("bytes"),
            length(value).alias("length"),
            length("step.whole").alias("match_length"),
            when(regexp_like(value, col("accept")), text_digest(value)).alias("secret"),
            _looks_random(value).alias("looks_random"),
        )
        .repartition("row_key")
        .distinct()
        .withColumn("end", F.sum("characters").over(running_window).cast("int"))
        .withColumn("byte_end", F.sum("bytes").over(running_window).cast("int"))
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("byte_start", col("byte_end") - col("length"))
        .filter(col("secret").isNotNull())
        .drop("number", "characters", "bytes", "length", "match_length")
    )


def _looks_random(value: Column) -> Column:
    has_varied_chars = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
    return (
        has_varied_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _count_owners_and_repos(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret, with map-side aggregation at every level."""
    return pin(
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
