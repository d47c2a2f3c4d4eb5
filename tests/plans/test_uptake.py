import pytest

from portal_uptake.plans.uptake import (
    activation_change_breakdown,
    estimate_uptake_curves,
)
from tests.support import (
    assert_same_rows,
    group_rows,
    compute_activation_rate,
    sql_rows,
)


def test_patients_are_at_risk_only_while_observed(spark):
    rows = [("x", 0, True), ("x", 29, False), ("x", 65, True), ("x", 400, False)]
    durations = spark.createDataFrame(rows, "group string, days int, activates boolean")
    assert_same_rows(
        estimate_uptake_curves(durations, "group").collect(),
        [("x", 0, 4, 1, 1 / 4), ("x", 60, 2, 1, 5 / 8), ("x", 390, 1, 0, 5 / 8)],
    )


def test_censored_patient_leaves_risk_set_mid_interval(spark):
    durations = spark.createDataFrame(
        [("x", 1, False), ("x", 20, True)], "group string, days int, activates boolean"
    )
    assert estimate_uptake_curves(durations, "group").collect() == [("x", 0, 2, 1, 1.0)]


def test_effects_sum_to_overall_change_for_each_dimension(spark, odd_dir):
    overall_change = compute_activation_rate(
        sql_rows("latest_versions", odd_dir)
    ) - compute_activation_rate(sql_rows("patients_clean", odd_dir))
    dimensions = group_rows(
        activation_change_breakdown(spark, odd_dir).collect(), "dimension"
    ).values()
    totals = [
        sum(group.mix_effect + group.rate_effect for group in groups)
        for groups in dimensions
    ]
    assert totals == pytest.approx([overall_change] * 5)
