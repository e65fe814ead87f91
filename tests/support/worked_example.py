"""A three-stock dataset with hand-calculated expected factors for both modes.

It covers a null-volume day, a zero-volume day, a month without any capital change, a stock without
capital records, and two April changes that are listed out of date order.
"""

from math import inf

import pytest

TRADES = [
    ("000001", "2020-01-02", 10, 100, 1000),
    ("000001", "2020-01-03", 10, 300, 3000),
    ("000001", "2020-01-06", 10, None, None),
    ("000001", "2020-02-03", 10, 200, 2000),
    ("000001", "2020-03-02", 10, 100, 1000),
    ("000001", "2020-03-03", 20, 300, 6000),
    ("000001", "2020-04-01", 10, 500, 5000),
    ("000001", "2020-05-06", 10, 700, 7000),
    ("000002", "2020-02-03", 5, 0, 0),
    ("000002", "2020-03-02", 5, 40, 200),
    ("000003", "2020-04-01", 2, 10, 20),
]
CAPITAL_CHANGES = [
    ("000001", "2020-01-10", 1000),
    ("000001", "2020-04-20", 4000),
    ("000001", "2020-04-05", 2000),
    ("000002", "2020-02-03", 500),
    ("000002", "2020-03-02", 800),
    ("000002", "2020-06-01", 1000),
]

_CORRECTED_FACTORS = [
    ("000001", 202001, None, None, None, 1527.5252, 0.15275252),
    ("000001", 202002, None, 0.4, 1, None, None),
    ("000001", 202003, 8.29405, 0.6, 0, 3535.5339, 0.14142136),
    ("000001", 202004, 7.600902, 0.25, 0, None, None),
    ("000001", 202005, 8.987197, 0.275, 0, None, None),
    ("000001", 202006, 8.517193, 0.4, 0, None, None),
    ("000002", 202003, None, 0.0, 1, None, None),
    ("000002", 202004, None, 0.05, 0, None, None),
    ("000002", 202005, 5.298317, 0.05, None, None, None),
    ("000002", 202006, None, 0.04, None, None, None),
    ("000003", 202006, 2.995732, None, None, None, None),
]
_AS_CODED_FACTORS = [
    ("000001", 202001, -inf, 0, 3, 152.7525, 1527.5252),
    ("000001", 202001, 6.907755, 0, 3, 152.7525, 1527.5252),
    ("000001", 202001, 8.006368, 0, 3, 152.7525, 1527.5252),
    ("000001", 202002, 7.600902, inf, 1, 0, 0),
    ("000001", 202003, 6.907755, inf, 2, 141.4214, 3535.5339),
    ("000001", 202003, 8.699515, inf, 2, 141.4214, 3535.5339),
    ("000001", 202004, 8.517193, 0.5, 1, 0, 0),
    ("000001", 202006, 0, inf, 0, 0, 0),
    ("000002", 202002, -inf, 0, 1, 0, 0),
    ("000002", 202003, 5.298317, 0, 1, 0, 0),
    ("000002", 202004, 0, inf, 0, 0, 0),
    ("000002", 202006, 0, 0.04, 0, 0, 0),
]
FACTORS_BY_MODE = {
    mode: [(*row[:2], *map(pytest.approx, row[2:])) for row in expected_rows]
    for mode, expected_rows in {
        "corrected": _CORRECTED_FACTORS,
        "as_coded": _AS_CODED_FACTORS,
    }.items()
}
