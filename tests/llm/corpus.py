"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidepanel.scaling.tasks import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "digest",
        "node",
        "copies",
        "root",
        "found",
        "findings",
        "row_key",
        "salt",
        "host",
    ),
    *(
        "rank",
        "group",
        "part",
        "bytes",
        "length",
        "block",
        "pool",
        "own",
        "steps",
        "response",
    ),
    *("payload", "draw", "number", "score", "verdict", "a.b"),
]

SYLLABLES = {
    "aa": "ka lo mi nu pe sa ti vo ha".split(),
    "bb": "sch ein ung ver ich zu är tz ge".split(),
    "cc": "eau oi qu é les ment ou ai ç".split(),
    "dd": "жа ли ко ну ре ст ова пр ы".split(),
    "ee": "xw yb dd wy ffr rh wd yx bry".split(),
}


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = [f"x{rng.randrange(10**6)}"] * n_added
    return " ".join(words)


def create_test_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra conflicting columns. Missing values are null."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
                table
            )
        return conn.sql(query).to_arrow_table()


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
