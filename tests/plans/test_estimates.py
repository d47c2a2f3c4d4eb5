"""Test that every estimate is within its documented error bound of the exact value."""

import math
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql.functions import col, when

from portal_uptake.plans import estimates
from tests.support import assert_same_rows, group_rows, sql_rows


def test_approx_patients_seen_is_within_error_bounds(spark, data_dir, master_rows):
    flags = {
        patient.patient_id: patient.activated_flag
        for patient in master_rows
        if patient.patient_id is not None
    }
    ids_by_group = defaultdict(list)
    for row in sql_rows("clean_encounters", data_dir):
        if row.patient_id in flags and row.enc_date:
            for period in (f"{row.enc_date:%Y-%m}", f"{row.enc_date:%Y}", "all"):
                ids_by_group[period, flags[row.patient_id]].append(row.patient_id)

    actual = estimates.approx_patients_seen(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for row in actual:
        exact = len(set(ids_by_group[row[:2]]))
        assert row.patients_estimate >= 1 and abs(row.patients_estimate - exact) <= max(
            2, 0.05 * exact
        )


def test_sketches_from_separate_runs_are_mergeable(spark):
    patients = spark.createDataFrame(
        [("a", 1), ("", 1)], "patient_id string, activated_flag int"
    )

    def build_sketches(month, *ids):
        rows = [(patient_id, datetime(2024, month, 1)) for patient_id in ids]
        encounters = spark.createDataFrame(
            rows, "patient_id string, enc_date timestamp_ntz"
        )
        return estimates.monthly_patient_sketches(patients, encounters)

    assert_same_rows(
        estimates.estimate_patients_per_period(
            build_sketches(1, "a", "a").union(build_sketches(2, "a", ""))
        ).collect(),
        [
            ("2024-01", 1, 2, 1),
            ("2024-02", 1, 2, 2),
            ("2024", 1, 4, 2),
            ("all", 1, 4, 2),
        ],
    )


def test_approx_encounter_quantiles_are_within_error_bounds(
    spark, data_dir, master_rows
):
    patients_by_bin = group_rows(master_rows, "birth_year_bin")
    actual = group_rows(
        estimates.approx_encounter_quantiles(spark, data_dir).collect(),
        "birth_year_bin",
    )
    assert actual.keys() == patients_by_bin.keys()
    for age_bin, patients in patients_by_bin.items():
        counts, quantiles = [patient.encounter_count for patient in patients], sorted(
            actual[age_bin]
        )
        assert [row[1:3] for row in quantiles] == [
            (percentile, len(counts)) for percentile in (25, 50, 75, 90, 99)
        ]
        assert quantiles == sorted(quantiles, key=lambda row: row.count_estimate)
        for _, percentile, size, estimate in quantiles:
            assert estimate in counts
            assert sum(count < estimate for count in counts) <= math.ceil(
                size * (percentile + 0.5) / 100
            )
            assert sum(count <= estimate for count in counts) >= math.floor(
                size * (percentile - 0.5) / 100
            )


def check_frequent_ids(actual, ids):
    counts = Counter(patient_id for patient_id in ids if patient_id is not None)
    total = counts.total()
    assert {key for key, count in counts.items() if count >= total / 1000} <= {
        row.patient_id for row in actual
    }
    for row in actual:
        assert row.total_rows == total and counts[row.patient_id] >= total / 2000
        assert abs(row.rows_estimate - counts[row.patient_id]) <= total / 2000


def test_finds_heavy_hitters(spark, data_dir, at_any_size):
    ids = [row.patient_id for row in sql_rows("clean_encounters", data_dir)]
    check_frequent_ids(
        estimates.approx_heavy_patient_ids(spark, data_dir).collect(), ids
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    patient_id = (
        when(row_id % 1000 == 1, "on the threshold")
        .when(row_id % 2100 == 2, "below half of it")
        .when(row_id % 3 == 0, "")
        .otherwise(row_id.cast("string"))
    )
    encounters = spark.range(300_000).select(patient_id.alias("patient_id"))
    check_frequent_ids(
        estimates.find_frequent_ids(encounters).collect(),
        encounters.toArrow()["patient_id"].to_pylist(),
    )
