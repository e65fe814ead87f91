"""End-to-end tests for the corpus pipeline. The documents and the credential are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, create_test_df, random_text
from tidepanel.scaling.tasks import create_local_dataframe


def write_data_dir(spark, folder, docs, items):
    docs_df = create_test_df(spark, docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(11)
    texts = {n: random_text(rng, 200, "aa" if n % 2 == 0 else "bb") for n in range(60)}
    benchmark_text = random_text(rng, 30)
    texts |= {100: None, 102: "", 104: "1 2 3", 106: random_text(rng, 200, "dd")}
    texts |= {110: texts[0], 112: apply_random_edits(rng, texts[2], 2)}
    texts |= {
        120: f"{texts[4][:400]}. {benchmark_text}. {texts[6][:400]}",
        122: f"kalo {benchmark_text}",
    }
    texts |= {
        130: f"{random_text(rng, 200)} token=a1b2c3d4e5f6g7",
        132: random_text(rng, 30_000),
    }
    labels = {n: "aa" if n % 2 == 0 else "bb" for n in range(60)}
    docs = [
        (n, text, labels.get(n), f"s{n % 5}" if n else None)
        for n, text in texts.items()
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    return (
        texts,
        benchmark_text,
        write_data_dir(spark, data_dir, [*docs, docs[9]], [(1, benchmark_text)]),
    )


def test_each_stage_applies_only_expected_changes(spark, planted, tmp_path):
    texts, benchmark_text, data_dir = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_changes = [
        ({100, 102, 104, 106}, {}),
        ({110, 112}, {}),
        ({122}, {120: texts[120].replace(benchmark_text, "…")}),
        (set(), {130: texts[130].replace("a1b2c3d4e5f6g7", "[REDACTED]")}),
    ]
    input_schema = docs.schema
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        texts = {
            n: text for n, text in texts.items() if n not in dropped_ids
        } | updated_texts
        assert docs.schema == input_schema
        assert dict(docs.select("doc_id", "text").collect()) == texts, name
        assert docs.filter("n_chars != length(text)").isEmpty()

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(text.split()) + 1 for n, text in texts.items()
    }


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
