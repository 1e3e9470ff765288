from fractions import Fraction

import numpy as np
import pytest

from tests.support import make_df
from tillwatch.operators.order_statistics import exact_medians, order_statistics

RNG = np.random.default_rng(1)
DISTRIBUTIONS = {
    "normal": RNG.normal(size=5000),
    "a third tied": np.concatenate([RNG.normal(size=2000), np.full(1001, 0.25)]),
    "adjacent doubles": 1 + RNG.integers(0, 3000, 4000) * 2.0**-52,
    "every magnitude": RNG.choice([-1, 1], 3000) * 10.0 ** RNG.uniform(-320, 308, 3000),
    "nested clusters": 1 + 0.01 * 0.5 ** RNG.uniform(0, 44, 4000),
    "infinities": np.array([-np.inf, 0.0, -0.0, np.inf, np.inf]),
}


def test_order_statistics_are_exact_across_distributions(spark):
    rows = [
        (name, value)
        for name, values in DISTRIBUTIONS.items()
        for value in values.tolist()
    ]

    def select_ranks(size):
        return [1, size // 3, size // 2, size // 2 + 1, size]

    actual = order_statistics(
        make_df(spark, "`group` string, value double", *rows),
        lambda group_sizes: {
            name: [0, *select_ranks(size)] for name, size in group_sizes.items()
        },
    )
    for name, values in DISTRIBUTIONS.items():
        assert actual[name] == [
            None,
            *(np.sort(values)[rank - 1] for rank in select_ranks(len(values))),
        ]


def test_medians_interpolate_and_ignore_missing_values(spark):
    rows = zip([1.0, 2.0, 3.0, 10.0, np.nan], [1, 2, None, 9, None], [None] * 5)
    df = make_df(spark, "`even.count` double, odd int, empty double", *rows)
    assert exact_medians(df, df.columns) == {"even.count": 2.5, "odd": 2}


@pytest.mark.parametrize("start", [2**63 - 1000, -(2**63)])
def test_medians_are_exact_for_integers_beyond_double_precision(spark, start):
    df = make_df(spark, "id bigint", *[(start + offset,) for offset in range(1000)])
    assert exact_medians(df, ["id"]) == {"id": start + Fraction(999, 2)}
