from portal_uptake.models.raking import rake, raked_portal_weights
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import ROWS_PER_TASK, temporary_settings
from tests.support import assert_same_rows, group_rows, sql_rows

DIMENSIONS = ("birth_year_bin", "omb_race", "sex_assigned_at_birth")


def reference_raking_weights(patients, sweeps):
    weights = {
        patient.patient_id: 1.0 for patient in patients if patient.activated_flag
    }
    margins = [
        group
        for dimension in DIMENSIONS
        for group in group_rows(patients, dimension).values()
    ]
    for group in margins * sweeps:
        activated_ids = [
            patient.patient_id for patient in group if patient.activated_flag
        ]
        weight_sum = sum(weights[patient_id] for patient_id in activated_ids)
        for patient_id in activated_ids:
            weights[patient_id] *= len(group) / weight_sum
    return weights.items()


def test_weights_match_reference_implementation(spark, data_dir, master_rows):
    assert_same_rows(
        raked_portal_weights(spark, data_dir).collect(),
        reference_raking_weights(master_rows, 20),
    )


def test_weights_match_reference_when_cells_exceed_task_limit(spark, odd_dir):
    with temporary_settings(spark, {ROWS_PER_TASK: "7"}):
        weights = raked_portal_weights(spark, odd_dir).collect()
    assert_same_rows(
        weights, reference_raking_weights(sql_rows("patients_clean", odd_dir), 20)
    )


def test_weights_match_reference_when_labels_exceed_broadcast_limit(
    spark, odd_dir, as_if_huge
):
    weights = rake(load_patients(spark, odd_dir), DIMENSIONS, sweeps=2)
    assert_same_rows(
        weights.collect(),
        reference_raking_weights(sql_rows("patients_clean", odd_dir), 2),
    )
