import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import rows
from tidepanel.functions.moments import count_std, count_sums, money_std, money_sums
from tidepanel.jobs import export

MAX_TICKS = 10**19


def make_tick_groups():
    """Generate tick (0.0001) groups of varied magnitude and spread, some at the internal split."""
    rng = random.Random(2)
    groups = [[5], [0, 0], [MAX_TICKS] * 40, [MAX_TICKS, -MAX_TICKS] * 30]
    for centre in (
        0,
        12345,
        10**13,
        -(10**13),
        7 * 10**13,
        10**16 + 1,
        9 * 10**18,
        -9 * 10**18,
    ):
        for spread in (0, 1, 100, 10**6, 10**12, 10**14, 10**17, 10**18):
            size = rng.randint(2, 30)
            groups.append([centre + rng.randint(-spread, spread) for _ in range(size)])
    return groups


def collect_stddevs(df):
    sums_df = df.groupBy("key").agg(
        money_sums("money").alias("m"), count_sums("shares").alias("s")
    )
    result = sums_df.select("key", money_std("m"), count_std("s")).collect()
    return {
        key: (money_stddev, shares_stddev)
        for key, money_stddev, shares_stddev in result
    }


def test_stddevs_are_exact_and_independent_of_partitioning(spark):
    groups = make_tick_groups()
    records = [
        (key, Decimal(ticks).scaleb(-4), ticks // 10**4)
        for key, group in enumerate(groups)
        for ticks in group
    ]
    df = spark.createDataFrame(records, "key int, money decimal(24,4), shares long")
    actual = collect_stddevs(df)

    assert actual[0] == (None, None)
    for key, group in list(enumerate(groups))[1:]:
        money_stddev = statistics.stdev(Fraction(ticks, 10**4) for ticks in group)
        shares_stddev = statistics.stdev(ticks // 10**4 for ticks in group)
        assert actual[key] == pytest.approx(
            (money_stddev, shares_stddev), rel=1e-12, abs=0
        ), group
    assert collect_stddevs(df.repartition(7)) == actual


def test_factors_are_finite_when_monthly_volume_exceeds_bigint(spark):
    volumes = [10**15 - 1, 10**15 - 3] * 4650
    trades_df = rows.trades(
        spark, [("1", "2020-01-02", 2, volume, 1) for volume in volumes]
    )
    changes_df = rows.changes(spark, [("1", "2020-01-02", 10), ("1", "2020-02-03", 10)])

    corrected = export.factors(trades_df, changes_df).orderBy("yearmon").collect()
    as_coded = (
        export.factors(trades_df, changes_df, "as_coded").orderBy("yearmon").collect()
    )
    assert corrected[0].std_turn == pytest.approx(statistics.stdev(volumes) / 10)
    assert as_coded[0].std_dolvol == pytest.approx(statistics.stdev(volumes))
    assert corrected[-1].turn == as_coded[-1].turn == pytest.approx(sum(volumes) / 10)
