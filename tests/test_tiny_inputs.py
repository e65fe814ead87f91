"""Test that every query handles empty input and input too small to compute statistics."""

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.runs import run_queries
from tidepanel.plans import catalog, sql

TWO_TRADES = [("1", "2021-12-30", 2, 5, 10), ("1", "2022-01-04", 3, 5, 15)]
INPUTS = {
    "nothing": {},
    "one stock": {
        "trade_rows": rows.trade_sheet(TWO_TRADES),
        "capital_rows": rows.capital_sheet([("1", "2021-11-01", 100)]),
    },
}


@pytest.mark.parametrize("case", INPUTS)
def test_all_queries_handle_empty_and_minimal_input(spark, tmp_path, subtests, case):
    data_dir = rows.write_data_dir(tmp_path, **INPUTS[case])
    for name, future in run_queries(spark, catalog.queries(), data_dir).items():
        with subtests.test(name):
            result = future.result()
            if name in sql.names():
                assert_same_rows(result, run_duckdb_query(name, data_dir))
            elif case == "nothing":
                assert result.num_rows == 0
