import math
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, lpad

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.plans.sampling import (
    draw_stratified_sample,
    match_pairs,
    matched_patient_pairs,
    stratified_patient_sample,
)
from tests.support import group_rows


def patients_with_ids(master_rows):
    return [patient for patient in master_rows if patient.patient_id is not None]


@pytest.fixture
def one_stratum(spark):
    """Return a single stratum of patients whose IDs and encounter counts increase with row order."""
    return spark.range(4000).select(
        lpad("id", 4, "0").alias("patient_id"),
        lit("all").alias("stratum"),
        (col("id") % 10 == 0).cast("int").alias("activated_flag"),
        col("id").alias("encounter_count"),
    )


def test_samples_five_percent_of_each_stratum(spark, data_dir, master_rows):
    columns = ("birth_year_bin", "omb_race", "activated_flag")
    strata = group_rows(patients_with_ids(master_rows), *columns)
    samples = group_rows(stratified_patient_sample(spark, data_dir).collect(), *columns)
    assert samples.keys() == strata.keys()
    for stratum, patients in strata.items():
        sample, size = samples[stratum], math.ceil(len(patients) / 20)
        assert sorted(row.draw_no for row in sample) == list(range(1, size + 1))
        assert (
            len(
                {row.patient_id for row in sample}
                & {patient.patient_id for patient in patients}
            )
            == size
        )
        assert {(row.stratum_patients, row.weight) for row in sample} == {
            (len(patients), len(patients) / size)
        }


def test_sample_depends_on_seed_not_row_order(one_stratum, at_any_size):
    def draw_sample(patients, seed):
        return {
            row.draw_no: int(row.patient_id)
            for row in draw_stratified_sample(patients, ["stratum"], 20, seed).collect()
        }

    sample = draw_sample(one_stratum, seed=1)
    assert (
        sample
        == draw_sample(one_stratum.repartition(5), seed=1)
        != draw_sample(one_stratum, seed=2)
    )
    assert mean(sample.values()) == pytest.approx(2000, abs=300)


def test_smaller_cohort_is_fully_matched_in_each_stratum(spark, data_dir, master_rows):
    pairs_by_stratum = group_rows(
        matched_patient_pairs(spark, data_dir).collect(), *DEMOGRAPHICS
    )
    for stratum, patients in group_rows(
        patients_with_ids(master_rows), *DEMOGRAPHICS
    ).items():
        pairs = pairs_by_stratum.pop(stratum, [])
        controls, activated = (
            {
                (patient.patient_id, patient.encounter_count)
                for patient in patients
                if patient.activated_flag == flag
            }
            for flag in (0, 1)
        )
        pair_count = min(len(controls), len(activated))
        assert sorted(pair.pair_no for pair in pairs) == list(range(1, pair_count + 1))
        assert (
            len(
                {(pair.activated_id, pair.activated_encounters) for pair in pairs}
                & activated
            )
            == pair_count
        )
        assert (
            len(
                {(pair.control_id, pair.control_encounters) for pair in pairs}
                & controls
            )
            == pair_count
        )
    assert not pairs_by_stratum


def test_control_selection_is_deterministic_and_independent_of_encounter_count(
    one_stratum,
):
    pairs = match_pairs(one_stratum, ["stratum"], seed=0).collect()
    assert sorted(pairs) == sorted(
        match_pairs(one_stratum.repartition(5), ["stratum"], seed=0).collect()
    )
    assert mean(pair.control_encounters for pair in pairs) == pytest.approx(
        2000, abs=200
    )
