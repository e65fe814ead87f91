from __future__ import annotations

import pytest


@pytest.fixture
def plans_run(spark, monkeypatch, capsys):
    """Provide a function that returns the physical plans of a result and all preceding checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def get_plans(result_df):
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return get_plans


@pytest.fixture
def pinned(spark, monkeypatch):
    """Record the DataFrames checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpoints
