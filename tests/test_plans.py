"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest

from tests.support.tasks import write_daily_market
from tidepanel.jobs import export
from tidepanel.operators import audits
from tidepanel.operators.panel import monthly_totals
from tidepanel.plans import catalog
from tidepanel.plans.inputs import MarketData


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_most_traded_stocks_applies_window_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(catalog.queries()["most_traded_stocks"](spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


def test_monthly_totals_uses_partial_hash_aggregate_without_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(monthly_totals(MarketData(spark, sample_dir).trades))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    pre_shuffle_ops = operators[: operators.index("Exchange")]
    assert pre_shuffle_ops[-1] == "HashAggregate" and "Sort" not in pre_shuffle_ops


def test_as_coded_factors_read_from_clean_trades_snapshot(spark, awkward_dir, tmp_path):
    with mock.patch.object(export, "factors", wraps=export.factors) as factors_spy:
        catalog.queries()["liquidity_factors_as_coded"](
            spark, awkward_dir, str(tmp_path)
        )
    input_files = factors_spy.call_args.args[0].inputFiles()
    assert input_files and all("/clean_trades/" in file for file in input_files)


def test_mode_differences_uses_partial_hash_aggregate_without_sort(
    spark, tmp_path, plan_of
):
    data = MarketData(spark, write_daily_market(tmp_path, stocks=2, days=40))
    with mock.patch.object(audits, "pin", wraps=audits.pin) as pin_spy:
        audits.mode_differences(data.trades, data.changes)
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(pin_spy.call_args.args[0]), re.MULTILINE
    )
    pre_shuffle_ops = operators[: operators.index("Exchange")]
    assert pre_shuffle_ops[-1] == "HashAggregate" and "Sort" not in pre_shuffle_ops
