"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash for grouping identical texts, or null for a null text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def wrap_row_in_struct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the whole input row as a struct named `row`, followed by `columns`.

    Temporary columns can then be added without colliding with the caller's column names. Use
    `select("row.*")` to restore the original columns.
    """
    return df.select(struct("*").alias("row"), *columns)


def replace_spans(text: Column, starts: Column, ends: Column, marker: str) -> Column:
    """Replace each span of UTF-8 bytes with `marker`; overlapping spans share one marker.

    The arrays may be in any order. If they are null or empty, the text is unchanged.
    """

    def splice(text_bytes: Column) -> Column:
        # With both arrays sorted, the segments to keep lie between each end and the next start.
        segments = zip_with(
            array_prepend(sort_array(ends), lit(0)),
            array_append(sort_array(starts), length(text_bytes)),
            lambda low, high: when(
                low <= high, text_bytes.substr(low + 1, high - low).cast("string")
            ),
        )
        return array_join(segments, marker)

    # Passing the text as a lambda argument casts it to binary once instead of once per span.
    replaced_text = transform(array(text.cast("binary")), splice)[0]
    return when(size(starts) > 0, replaced_text).otherwise(text)
