from collections import Counter

from portal_uptake.plans.sharing import release_patients, shareable_patient_table
from portal_uptake.sources.csv_outputs import read_csv_output
from tests.support import assert_same_rows


def test_suppresses_trailing_labels_then_withholds_remaining_small_groups(
    spark, at_any_size
):
    rows = (
        [("a", "x", 1)] * 20
        + [("a", "y", 1)] * 2
        + [("a", "x", 0), ("a", "z", 0), ("b", "x", 1), ("c", "x", 0)]
    )
    patients = spark.createDataFrame(
        rows, "age string, race string, activated_flag int"
    )
    release = release_patients(patients, ["age", "race"], min_group=3)
    expected = {
        ("a", "x", 1): 20,
        ("a", "x", 0): 1,
        ("a", None, 1): 2,
        ("a", None, 0): 1,
    }
    assert Counter(map(tuple, release.rows.collect())) == expected
    assert (release.lost_labels, release.withheld) == (3, 2)


def test_csv_output_matches_released_table(spark, odd_dir, tmp_path):
    released = shareable_patient_table(spark, odd_dir, str(tmp_path))
    written = read_csv_output(
        spark, str(tmp_path / "shareable_patient_table"), released.schema
    ).collect()
    assert_same_rows(written, released.collect())
    assert min(Counter(row[:-1] for row in written).values()) >= 11
