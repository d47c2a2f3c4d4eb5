import pytest
from pyspark.sql.functions import array, lit, repeat, spark_partition_id

from portal_uptake.operators.joins import fits_broadcast, join_lookup
from portal_uptake.session import BROADCAST_BYTES, temporary_settings
from tests.support import assert_same_rows

ROWS = [
    ("hot" if number % 3 else [None, "a", "b", "stranger"][number % 4], number)
    for number in range(600)
]
LOOKUP = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}


def run_lookup_join(spark, how):
    df = spark.createDataFrame(ROWS, "key string, number int")
    return join_lookup(
        df, spark.createDataFrame(LOOKUP.items(), "key string, found int"), ["key"], how
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_preserves_rows(spark, how, at_any_size):
    expected = {
        "inner": [(key, number, LOOKUP[key]) for key, number in ROWS if key in LOOKUP],
        "left": [(key, number, LOOKUP.get(key)) for key, number in ROWS],
        "left_semi": [row for row in ROWS if row[0] in LOOKUP],
        "left_anti": [row for row in ROWS if row[0] not in LOOKUP],
    }
    assert_same_rows(run_lookup_join(spark, how).collect(), expected[how])


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    partition_ids = [
        row.task
        for row in run_lookup_join(spark, "left")
        .withColumn("task", spark_partition_id())
        .collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(ROWS) / 3


def test_broadcast_limit_uses_bytes_not_row_count(spark):
    with temporary_settings(spark, {BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(
            spark.range(1).select(array(repeat(lit("x"), 2000)).alias("texts"))
        )
