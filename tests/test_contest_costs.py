"""Tests for shuffle and scan costs of factor scaling and model comparison on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from tests.support.tasks import stages_run
from tidepanel.columns import STOCK_MONTH_KEYS
from tidepanel.research.cross_section import rank_scale_factors, get_scaled_column_names
from tidepanel.scaling.workspace import pin

ROWS, FACTORS = 200, [f"f{i}" for i in range(17)]


@pytest.fixture(scope="module")
def wide(spark):
    rng = np.random.default_rng(2)
    sample_values = [
        None,
        np.nan,
        np.inf,
        -np.inf,
        0.0,
        -0.0,
        1.0,
        1.0,
        *rng.normal(size=30),
    ]
    columns = {
        name: [sample_values[i] for i in rng.integers(len(sample_values), size=ROWS)]
        for name in FACTORS
    }
    columns |= {"f3": pa.nulls(ROWS, pa.float64()), "f15": rng.integers(3, size=ROWS)}
    keys = {
        "stock_id": [f"{i // 2:06d}" for i in range(ROWS)],
        "yearmon": [202003, *(202001 + i % 2 for i in range(1, ROWS))],
    }
    return pin(spark.createDataFrame(pa.table(keys | columns)))


def scaled_factor_matrix(df, factors):
    scaled_pdf = (
        rank_scale_factors(df, factors).toPandas().sort_values(list(STOCK_MONTH_KEYS))
    )
    return scaled_pdf[get_scaled_column_names(factors)].to_numpy()


@pytest.fixture(scope="module")
def expected(wide):
    return np.hstack(
        [
            scaled_factor_matrix(wide, FACTORS[:9]),
            scaled_factor_matrix(wide, FACTORS[9:]),
        ]
    )


def test_wide_table_ranks_are_exact_without_unpivoting(spark, wide, expected):
    with stages_run(spark) as stages:
        np.testing.assert_array_equal(scaled_factor_matrix(wide, FACTORS), expected)
    assert max(stage.rows_shuffled for stage in stages) <= 2 * ROWS


def test_wide_table_ranks_are_unchanged_when_months_exceed_task_size(
    wide, expected, tiny_tasks
):
    np.testing.assert_array_equal(scaled_factor_matrix(wide, FACTORS), expected)
