"""Resolve each file's licence from its own notice or the nearest ancestor licence file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tidepanel.llm.license_matching import match_license_passages
from tidepanel.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNISED,
    LicenseTemplate,
)
from tidepanel.scaling.joins import attach
from tidepanel.scaling.workspace import pin

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_FOLDER_KEYS = ["tree", "folder"]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate | tuple] = TEMPLATES,
    threshold: float = 0.8,
    coverage: float = 0.75,
    max_unmatched_words: int = 150,
) -> DataFrame:
    """Return the resolved licence for each row of `files` (doc_id, repository, path, text).

    In addition to doc_id, repository and path, the output columns are:

    - `license` and its `cosine` similarity, or null;
    - `origin`: `own` if the file's text has a licence passage, else `inherited` if its folder or
      an ancestor in the same repository has a licence file, else `none`;
    - `license_path`, the file the licence came from, and `passages`, all matches in the file's own
      text; see `match_license_passages`, which also describes `threshold` and `coverage`.

    The first passage determines the licence; later ones, such as bundled licences, are only
    reported. A licence file with more than `max_unmatched_words` unmatched words before a full
    licence or around a notice resolves to `NOASSERTION`, and still overrides ancestor licences.
    Multiple licence files in one folder are ranked by grants first, then highest cosine, then path.

    Texts are never truncated, and a null or empty text has no passages. A file with a null
    repository or path neither inherits nor propagates a licence. Duplicate rows are preserved,
    extra columns are ignored, and empty input gives empty output.
    """
    files = files.select("doc_id", "repository", "path", "text")
    path_segments = array_remove(array_remove(split("path", "/"), ""), ".")
    file_name = coalesce(try_element_at("steps", lit(-1)), lit(""))
    is_license_file = file_name.rlike(_LICENSE_FILE_PATTERN)
    folder_segments = F.slice("steps", 1, greatest(size("steps") - 1, lit(0)))
    first_passage = get("passages", 0)
    accepted_passage = when(
        ~is_license_file | (first_passage["other_words"] <= max_unmatched_words),
        first_passage,
    )
    license_id = coalesce(
        accepted_passage["license"], when(is_license_file, UNRECOGNISED)
    )
    own_license = struct(
        license_id.alias("license"), accepted_passage["cosine"].alias("cosine"), "path"
    )
    scanned_files = pin(
        files.withColumn(
            "passages", match_license_passages(files, templates, threshold, coverage)
        )
        .withColumn("steps", path_segments)
        .withColumns(
            {
                "tree": when(col("path").isNotNull(), col("repository")),
                "folder": array_join(folder_segments, "/"),
                "is_license_file": is_license_file,
                "own": when(license_id.isNotNull(), own_license),
            }
        )
        .drop("text", "steps")
    )
    resolved_license = coalesce("own", "inherited")
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return attach(
        scanned_files,
        _resolve_inherited_licenses(scanned_files),
        _FOLDER_KEYS,
        spread_by=["doc_id"],
        how="left",
    ).select(
        "doc_id",
        "repository",
        "path",
        resolved_license["license"].alias("license"),
        resolved_license["cosine"].alias("cosine"),
        origin.alias("origin"),
        resolved_license["path"].alias("license_path"),
        "passages",
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Return each folder's licence from the nearest licence file in it or an ancestor, if any."""
    no_grant = col("own.license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED)
    precedence = struct(
        no_grant, -coalesce("own.cosine", lit(0.0)), "path", "own.license"
    )
    declared_licenses = pin(
        scanned_files.filter("is_license_file")
        .groupBy("tree", col("folder").alias("ancestor"))
        .agg(min_by("own", precedence).alias("inherited"))
    )
    folder_depth = when(col("folder") == "", 0).otherwise(size(split("folder", "/")))
    ancestors = (
        scanned_files.select(*_FOLDER_KEYS)
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), folder_depth)))
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    )
    return pin(
        attach(ancestors, declared_licenses, ["tree", "ancestor"], spread_by=["folder"])
        .groupBy(*_FOLDER_KEYS)
        .agg(max_by("inherited", "depth").alias("inherited"))
    )
