import pytest

from portal_uptake.models.imputation import imputed_activation_rates, imputed_rates
from tests.support import assert_same_rows, group_rows, compute_activation_rate


def test_every_patient_is_assigned_to_an_observed_group(spark, data_dir, master_rows):
    rates_by_dimension = group_rows(
        imputed_activation_rates(spark, data_dir).collect(), "dimension"
    )
    for dimension in ("omb_race", "omb_ethnicity", "sex_assigned_at_birth"):
        groups, observed = rates_by_dimension.get((dimension,), []), group_rows(
            master_rows, dimension
        )
        observed.pop(("Missing",), None)
        assert_same_rows(
            [
                (group.label, group.observed_patients, group.observed_rate)
                for group in groups
            ],
            [
                (label, len(patients), compute_activation_rate(patients))
                for (label,), patients in observed.items()
            ],
        )
        assert sum(group.patients for group in groups) == pytest.approx(
            len(master_rows)
        )
        for group in groups:
            assert 0 <= group.rate_low <= group.activation_rate <= group.rate_high <= 1
            assert (
                0 <= group.missing_information < 1
                and group.patients >= group.observed_patients
            )


@pytest.fixture
def masked(spark):
    """Groups a and b with rates 0.3 and 0.6, of whose not activated patients half have lost their label."""
    return (
        spark.range(20_000)
        .selectExpr(
            "id",
            "if(id % 2 = 0, 'a', 'b') AS truth",
            "int(id div 2 % 10 < if(id % 2 = 0, 3, 6)) AS flag",
        )
        .selectExpr(
            "if(flag = 0 AND id < 10000, 'Missing', truth) AS group",
            "flag AS activated_flag",
            "if(id < 100, 'no donors', 'usual') AS birth_year_bin",
            "'0' AS encounter_count_group",
            "'Missing' AS first_race",
            "truth",
        )
    )


@pytest.mark.parametrize("labels_per_draw", [1, 100])
def test_imputation_corrects_bias_from_missing_labels(masked, labels_per_draw):
    a, b = sorted(
        imputed_rates(masked, ["group"], labels_per_draw=labels_per_draw).collect()
    )
    for group, true_rate in ((a, 0.3), (b, 0.6)):
        assert group.rate_low < true_rate < group.rate_high < group.observed_rate
        assert group.rate_high - group.rate_low < 0.03 and group.missing_information > 0


def test_perfect_predictor_gives_zero_missing_information(masked):
    a, b = sorted(
        imputed_rates(
            masked.withColumn("first_race", masked["truth"]), ["group"]
        ).collect()
    )
    assert (a.activation_rate, b.activation_rate) == pytest.approx((0.3, 0.6))
    assert a.missing_information == b.missing_information == 0


def test_seeded_imputation_is_independent_of_row_order(masked):
    original_rates, repartitioned_rates = (
        imputed_rates(master_df, ["group"], seed=5).collect()
        for master_df in (masked, masked.repartition(3))
    )
    assert_same_rows(original_rates, repartitioned_rates)
