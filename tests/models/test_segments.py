from collections import Counter

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.models.segments import cluster_patients, patient_segments
from tests.support import assert_same_rows, group_rows


def distance(features, profile):
    return sum(value != mode for value, mode in zip(features, profile))


def test_segments_converge_to_fixed_point(spark, data_dir, master_rows):
    features_by_id = {
        patient.patient_id: tuple(
            patient[name] for name in (*DEMOGRAPHICS, "encounter_count_group")
        )
        for patient in master_rows
        if not patient.activated_flag
    }
    rows = patient_segments(spark, data_dir).collect()
    assert Counter(row.patient_id for row in rows) == Counter(features_by_id.keys())
    segments = sorted({(row.segment_no, tuple(row.profile)) for row in rows})
    profiles = {profile for _, profile in segments}
    assert [segment_no for segment_no, _ in segments] == list(
        range(1, len(profiles) + 1)
    )
    assert len(profiles) == min(6, len(set(features_by_id.values())))

    for row in rows:
        features = features_by_id[row.patient_id]
        assert (
            row.distance
            == distance(features, row.profile)
            == min(distance(features, profile) for profile in profiles)
        )
    for members in group_rows(rows, "segment_no").values():
        for index, label in enumerate(members[0].profile):
            counts = Counter(
                features_by_id[member.patient_id][index] for member in members
            )
            assert counts[label] == max(counts.values())


def test_one_segment_per_profile_when_profiles_are_fewer_than_segments(spark):
    patients = spark.createDataFrame(
        [("1", "a"), ("2", "a"), (None, "b")], "patient_id string, label string"
    )
    expected = [("1", 1, ["a"], 0), ("2", 1, ["a"], 0), (None, 2, ["b"], 0)]
    assert_same_rows(
        cluster_patients(patients, ["label"], segments=6).collect(), expected
    )
