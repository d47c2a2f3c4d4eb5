import pytest
from pyspark.sql.functions import array, lit

from portal_uptake.functions.statistics import (
    exact_product,
    t_critical,
    wilson_interval,
)
from tests.support import evaluate


def test_wilson_intervals_for_ten_trials(spark):
    intervals = evaluate(
        spark,
        lambda successes: array(*wilson_interval(successes, lit(10))),
        [0, 5, 10],
        "bigint",
    )
    assert intervals[0] == [0.0, pytest.approx(0.2775, abs=1e-4)]
    assert intervals[5] == pytest.approx([0.2366, 0.7634], abs=1e-4)
    assert intervals[10] == [pytest.approx(0.7225, abs=1e-4), 1.0]


def test_t_critical_matches_reference_values(spark):
    expected = {4: 2.776, 10: 2.228, 30: 2.042, 10**9: 1.96}
    assert evaluate(
        spark, lambda dof: t_critical(1 / dof), expected, "int"
    ) == pytest.approx(expected, abs=0.01)


def test_products_of_large_counts_are_exact(spark):
    count = 10**15 + 1
    assert evaluate(
        spark, lambda value: exact_product(value, value), [count], "bigint"
    ) == {count: count * count}
