"""Tests for cell parsing against Python's exact arithmetic. The malformed cells are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tidepanel.functions import cells

EDGE_NUMBERS = [
    *(
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        ".5",
        "5.",
        "1e",
        "1e100",
        "--",
        "-",
        "NaN",
        "Infinity",
    ),
    *(
        "1,204.50",
        "１２",
        "0x10",
        "1d",
        "0",
        "-0",
        "-0.0",
        "007",
        "0" * 50 + "12",
        "1200.0",
    ),
    *(
        "-0.9",
        "-1.9",
        "0.00005",
        "-0.00005",
        "0.0000" + "4" + "9" * 50,
        "0." + "9" * 50,
    ),
    *(
        "999999999999999",
        "999999999999999.99995",
        "1000000000000000",
        "-1000000000000000",
    ),
    *(
        "1.20000E+06",
        "1e15",
        "9.99e14",
        "9E+40",
        "0E+99",
        "-1e-99",
        "9." + "9" * 45 + "e2",
    ),
]


def parse_exact_decimal(text):
    if text is None or not re.fullmatch(
        r"-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]{1,2})?", text
    ):
        return None
    value = Decimal(text)
    return value if value.copy_abs() < 10**15 else None


def random_number(rng):
    def generate_digits(max_length):
        return "".join(rng.choices("0999123456", k=rng.randint(1, max_length)))

    fraction = rng.choice(["", "." + generate_digits(25)])
    power = rng.randint(-20, 20)
    exponent = rng.choice(["", "", f"e{power}", f"E{power:+03}"])
    return rng.choice(["", "-"]) + generate_digits(17) + fraction + exponent


def test_numeric_parsing_matches_python_decimal(spark):
    rng = random.Random(1)
    texts = EDGE_NUMBERS + [random_number(rng) for _ in range(3000)]
    parsers = (
        cells.to_count,
        cells.to_price,
        cells.to_money,
        cells.is_number,
        cells.is_negative,
    )
    df = spark.createDataFrame([(text,) for text in texts], "cell string")
    for text, count, price, money, is_number, is_negative in df.select(
        "cell", *[parse("cell") for parse in parsers]
    ).collect():
        value = parse_exact_decimal(text)
        if value is None:
            assert (count, price, money, bool(is_number)) == (
                None,
                None,
                None,
                False,
            ), text
        else:
            rounded = value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            assert (count, price, money) == (int(value), float(text), rounded), text
            assert (is_number, is_negative) == (True, value < 0), text


def test_to_date_accepts_only_valid_dates_from_1900_to_2099(spark):
    valid = {
        "2020-1-5": date(2020, 1, 5),
        "2020-02-29": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "2099-12-31": date(2099, 12, 31),
    }
    invalid = [
        *(
            "1899-12-31",
            "2100-01-01",
            "1900-02-29",
            "2021-02-30",
            "2021-13-01",
            "2021-00-10",
        ),
        *(
            "20220614",
            "2020/07/09",
            "2020-01",
            "2019-04-08 ",
            "2019-04-08\n",
            "２０２１-03-05",
        ),
        *("2022-05-17 00:00:00", "2020-001-05", "", None),
    ]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "cell string")
    actual = dict(df.select("cell", cells.to_date("cell")).collect())
    assert actual == {**valid, **dict.fromkeys(invalid)}
