"""A small synthetic market dataset covering edge cases. All values, including invalid ones, are fake.

One stock is skewed to a third of the rows, two have identical series, one has a constant price, and
others list late, delist or are suspended. It includes zero and negative counts, months without any
capital change, duplicate and late-arriving rows, and missing or malformed cells.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.support import rows
from tests.support.workbook import build_capital_workbook, build_trade_workbook

STOCKS = [f"{number:06d}" for number in range(1, 22)] + [
    " 000003",
    "０００００４",
    'a,"b"',
]
HEAVY, TWIN, OTHER_TWIN, FLAT = STOCKS[:4]
INDUSTRIES = ["C13", "A01", "C14", "J66"]

_DIRTY_NUMBERS = [
    None,
    "",
    "--",
    "NaN",
    "1,204.50",
    "9E+40",
    " 37",
    "0",
    "-250",
    "1.2E+03",
    "12.0",
]
_DIRTY_DATES = [None, "", "2021-02-30", "20220614", "9999-12-31", "待定"]


def write_edge_case_market(folder: Path) -> str:
    rng = random.Random(5)
    restated_trades = [(stock, "2023-06-05", 9.5, 700, 6650) for stock in STOCKS[:6]]
    new_trades = [
        (stock, f"2023-07-0{day}", 9, day, day * 9)
        for stock in STOCKS[3:]
        for day in (3, 4)
    ]
    files = {
        "in/LT_1.xlsx": build_trade_workbook(restated_trades + new_trades),
        "in/LT_2.xlsx": b"not a workbook",
        "in/TRD_Capchg.xlsx": build_capital_workbook(
            [(stock, "2023-06-01", 5000) for stock in STOCKS]
        ),
    }
    return rows.write_data_dir(
        folder,
        trade_rows=rows.table("trade_rows", _make_trade_rows(rng)),
        capital_rows=rows.table("capital_rows", _make_capital_rows(rng)),
        workbooks=rows.delivery(files),
        industry_rulings=rows.table("industry_rulings", _make_rulings(rng)),
        industries=rows.table("industries", [(code, code[0]) for code in INDUSTRIES]),
        financial_statements=rows.table("financial_statements", _make_filings(rng)),
        corporate_actions=rows.table("corporate_actions", _make_corporate_actions(rng)),
        risk_free_rates=rows.table("risk_free_rates", _make_rates(rng)),
        listings=rows.table("listings", _make_listings(rng)),
    )


def _make_trade_rows(rng: random.Random) -> list[tuple]:
    days = [date(2019, 10, 1) + timedelta(offset) for offset in range(0, 1360, 3)]
    days = [day for day in days if (day.year, day.month) != (2020, 8)]
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    records = [(label, "日期", "元", "股", "元") for label in ("证券代码", "没有单位")]
    for stock_index, stock in enumerate(STOCKS):
        stock_rng = random.Random(TWIN if stock == OTHER_TWIN else stock)
        price = stock_rng.uniform(5, 50)
        max_volume = stock_rng.choice([300, 20_000, 90_000_000])
        listed_days = (
            days
            if stock_index < 15
            else days[stock_rng.randrange(200) : stock_rng.randrange(250, len(days))]
        )
        for day in listed_days:
            if stock != FLAT:
                price *= (
                    1
                    + market_returns[day]
                    + stock_rng.gauss(0, 0.003 * (1 + stock_index % 8))
                )
            if stock_rng.random() < (0.9 if stock_index % 9 == 8 else 0.05):
                continue
            for _ in range(9 if stock == HEAVY else 1):
                volume = (
                    0 if stock_rng.random() < 0.1 else stock_rng.randrange(max_volume)
                )
                row = [
                    stock,
                    f"{day.year}-{day.month}-{day.day}",
                    f"{price:.2f}",
                    str(volume),
                ]
                row.append(f"{volume * price:.5f}")
                if stock_rng.random() < 0.04:
                    row[stock_rng.randrange(2, 5)] = stock_rng.choice(_DIRTY_NUMBERS)
                if stock_rng.random() < 0.01:
                    row[1] = stock_rng.choice(_DIRTY_DATES)
                if stock_rng.random() < 0.005:
                    row[0] = stock_rng.choice([None, ""])
                records += [tuple(row)] * (2 if stock_rng.random() < 0.02 else 1)
    rng.shuffle(records)
    first_loaded_at = datetime(2019, 11, 9, 20, tzinfo=timezone.utc)
    return [
        (
            *row,
            rng.choice(["b/LT_9", "b/LT_10", "旧/LT_1"]),
            i,
            first_loaded_at + timedelta(hours=i),
        )
        for i, row in enumerate(records)
    ]


def _make_capital_rows(rng: random.Random) -> list[tuple]:
    records = []
    for stock in [*STOCKS[:-2], "900001", None]:
        stock_rng = random.Random(f"capital {TWIN if stock == OTHER_TWIN else stock}")
        if stock_rng.random() < 0.9:
            records.append(
                (stock, "2019-06-30", str(stock_rng.randrange(10**6, 10**10)))
            )
        for _ in range(stock_rng.randrange(7)):
            day = f"{stock_rng.randrange(2020, 2024)}-{stock_rng.choice([1, 2, 3, 5, 9])}-{stock_rng.choice([4, 28])}"
            for _ in range(stock_rng.choice([1, 1, 2])):
                dirty_shares = stock_rng.choice(
                    ["0", "-5000", None, "n/a", "7000000.9", "7E6"]
                )
                records.append(
                    (
                        stock,
                        day,
                        (
                            dirty_shares
                            if stock_rng.random() < 0.3
                            else str(stock_rng.randrange(10**9))
                        ),
                    )
                )
    records += [(HEAVY, dirty_date, "1") for dirty_date in _DIRTY_DATES]
    src_files = ["main.xlsx"] * (len(records) - 20) + ["late.xlsx"] * 20
    src_rows = [*range(len(records) - 20), *range(20)]
    return [
        (*row, src_file, src_row)
        for row, src_file, src_row in zip(records, src_files, src_rows)
    ]


def _make_rulings(rng: random.Random) -> list[tuple]:
    codes = ["C13"] * 5 + ["A01", "A01", "C14", "c13", " C13", "Z99", None]
    dates = [
        date(2019, 1, 1),
        date(2021, 3, 31),
        date(2021, 4, 1),
        date(2030, 1, 1),
        None,
    ]
    rulings = [(stock, date(2018, 5, 1), rng.choice(codes)) for stock in STOCKS[:-1]]
    rulings += [
        (rng.choice([*STOCKS, None]), rng.choice(dates), rng.choice(codes))
        for _ in range(50)
    ]
    rulings_with_ids = [
        (ruling_id, *ruling) for ruling_id, ruling in enumerate(rulings)
    ]
    return rulings_with_ids + rulings_with_ids[::7]


def _make_filings(rng: random.Random) -> list[tuple]:
    filings = []
    for stock in [*STOCKS[:-1], None]:
        for year in [2018, 2019, 2020, 2021, 2022, None]:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                delay = timedelta(rng.choice([0, 90, 90, 91, 200, 500]))
                published_on = (
                    date(year or 2020, 12, 31) + delay if rng.random() < 0.95 else None
                )
                amounts = [None, 0, -7, *rng.sample(range(10**9), 27)]
                items = rng.choices(amounts, k=len(rows.STATEMENT_ITEMS))
                filings.append((stock, year, published_on, *items))
    return _add_ids_and_duplicates(rng, filings)


def _make_corporate_actions(rng: random.Random) -> list[tuple]:
    ex_dates = [
        date(2019, 9, 1) + timedelta(offset) for offset in [*range(0, 1500, 97), 98, 99]
    ]
    actions = [
        (
            rng.choice([*STOCKS, None]),
            rng.choice([*ex_dates, None]),
            rng.choice([None, 0.0, 0.1, 0.35, 1.5, -1.0, math.nan]),
            rng.choice([None, 1.0, 1.1, 2.0, 0.5, 0.0, math.inf]),
        )
        for _ in range(400)
    ]
    return _add_ids_and_duplicates(rng, actions)


def _make_rates(rng: random.Random) -> list[tuple]:
    months = [
        year * 100 + month for year in range(2019, 2024) for month in range(1, 13)
    ]
    rates = {month: rng.uniform(0, 0.003) for month in months if month != 202103}
    return list((rates | {202107: math.nan}).items())


def _make_listings(rng: random.Random) -> list[tuple]:
    listing_dates = [
        date(1995, 3, 9),
        date(2019, 2, 1),
        date(2020, 8, 31),
        date(2021, 5, 2),
        None,
    ]
    delisting_dates = [
        None,
        None,
        *listing_dates,
        date(2021, 5, 1),
        date(2022, 11, 30),
        date(2030, 1, 1),
    ]
    final_returns = [None, -1.0, -0.3, 0.2, -99.0, math.nan, math.inf]
    records = [
        (
            stock,
            rng.choice(listing_dates),
            rng.choice(delisting_dates),
            rng.choice(final_returns),
        )
        for stock in [*STOCKS[1:], "900001", None] * 2
    ]
    return _add_ids_and_duplicates(
        rng, [*records, ("900002", date(2030, 1, 1), None, None)]
    )


def _add_ids_and_duplicates(rng: random.Random, records: list[tuple]) -> list[tuple]:
    rng.shuffle(records)
    records_with_ids = [
        (record_id, *record) for record_id, record in enumerate(records)
    ]
    return records_with_ids + records_with_ids[::7]
