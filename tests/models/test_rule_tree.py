import pytest

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.models.rule_tree import activation_rule_tree, learn_rules
from tests.support import group_rows, compute_activation_rate


def matches_rule(patient, rule):
    return all(
        labels is None or patient[dimension] in labels
        for dimension, labels in zip(DEMOGRAPHICS, rule[1:6])
    )


def squared_error(size, activated):
    return activated * (1 - activated / size)


def test_rules_partition_patients_and_fit_no_worse_than_single_label_splits(
    spark, data_dir, master_rows
):
    rules = sorted(
        activation_rule_tree(spark, data_dir).collect(), key=lambda rule: rule.rule_no
    )
    assert [rule.rule_no for rule in rules] == list(range(1, len(rules) + 1)) and len(
        rules
    ) <= 8
    assert rules == sorted(rules, key=lambda rule: -rule.activation_rate)
    assert all(
        sum(matches_rule(patient, rule) for rule in rules) == 1
        for patient in master_rows
    )
    total = len(master_rows)
    total_activated = sum(patient.activated_flag for patient in master_rows)
    for rule in rules:
        members = [patient for patient in master_rows if matches_rule(patient, rule)]
        assert rule.patients == len(members) >= total / 100
        assert rule.activation_rate == pytest.approx(compute_activation_rate(members))

    error = sum(
        squared_error(rule.patients, rule.patients * rule.activation_rate)
        for rule in rules
    )
    for group in (
        group
        for dimension in DEMOGRAPHICS
        for group in group_rows(master_rows, dimension).values()
    ):
        size = len(group)
        activated = sum(patient.activated_flag for patient in group)
        if min(size, total - size) >= total / 100:
            assert error <= squared_error(size, activated) + squared_error(
                total - size, total_activated - activated
            )


@pytest.mark.parametrize("labels", [1000, 2000, 20_000])
def test_splits_on_high_cardinality_labels(spark, labels):
    constant_columns = (
        f"'x' AS {dimension}" for dimension in DEMOGRAPHICS if dimension != "omb_race"
    )
    patients = spark.range(20_000).selectExpr(
        *constant_columns,
        f"string(id % {labels}) AS omb_race",
        "int(id % 2) AS activated_flag",
    )
    rules = learn_rules(patients).selectExpr(
        "rule_no", "size(omb_races)", "patients", "activation_rate"
    )
    assert sorted(rules.collect()) == [
        (1, labels // 2, 10_000, 1.0),
        (2, labels // 2, 10_000, 0.0),
    ]
