import itertools
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tidepanel.llm.expressions import replace_spans
from tidepanel.llm.words import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    iter_text_slices,
    split_words,
)
from tidepanel.scaling.tasks import create_local_dataframe

PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXTS = st.lists(
    st.none() | st.text("aZ09 \t\n\0_-É\N{NO-BREAK SPACE}語😀", max_size=12)
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_reference_regex(texts, separators):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    for text, (start, end) in zip(texts, itertools.pairwise(words.bounds), strict=True):
        expected = re.finditer(PATTERNS[separators], (text or "").encode().lower())
        tokens = words.vocabulary.take(words.codes[start:end]).to_pylist()
        actual = zip(tokens, words.starts[start:end], words.ends[start:end])
        assert list(actual) == [(match[0], *match.span()) for match in expected]


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 2**20, None, "y" * 2**23, "", "z", "z" * 2**21, "w"])
    chunks = [texts[row_slice] for row_slice in iter_text_slices(texts)]
    assert len(chunks) == 3 and pa.concat_arrays(chunks) == texts


def test_replaces_unsorted_and_overlapping_spans(spark):
    rows = [
        ("é0123456789", [8, 2, 3], [10, 6, 5], "é#45#89"),
        ("abc", [0], [3], "#"),
        ("abc", [], [], "abc"),
        ("abc", None, None, "abc"),
        (None, [], [], None),
    ]
    df = create_local_dataframe(
        spark, rows, "text string, s array<int>, e array<int>, expected string"
    )
    replaced_col = replace_spans(col("text"), col("s"), col("e"), "#")
    assert [row[0] for row in df.select(replaced_col).collect()] == [
        row[-1] for row in rows
    ]
