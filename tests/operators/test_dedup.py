import pytest

from portal_uptake.operators.dedup import keep_first
from tests.support import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 13])
def test_keeps_entire_first_row_regardless_of_partitioning(spark, partitions):
    rows = [
        (key, index, f"{key} {index}" if index else None)
        for index in range(50)
        for key in ("a", "", None)
    ]
    df = spark.createDataFrame(
        rows[::-1], "key string, place int, value string"
    ).repartition(partitions)
    assert_same_rows(keep_first(df, ["key"], ["place"]).collect(), rows[:3])
