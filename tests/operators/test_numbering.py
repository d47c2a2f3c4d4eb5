import random

from pyspark import TaskContext
from pyspark.sql.functions import desc

from portal_uptake.operators.numbering import number_rows
from tests.support import assert_same_rows

VALUES = random.Random(1).sample(range(10_000), 500)


def test_row_numbers_are_consecutive_across_partitions(spark, at_any_size):
    df = spark.createDataFrame([(value,) for value in VALUES], "value int")
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(VALUES, reverse=True), start=1)
    ]
    assert_same_rows(number_rows(df, [desc("value")], "no").collect(), expected)


def test_row_numbers_restart_per_group_when_groups_span_partitions(spark, at_any_size):
    groups = {"hot": VALUES[:400], None: VALUES[400:499], "single": VALUES[499:]}
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key string, value int",
    )
    expected = [
        (key, value, row_number, len(values))
        for key, values in groups.items()
        for row_number, value in enumerate(sorted(values), start=1)
    ]
    assert_same_rows(
        number_rows(df, ["value"], "no", within=["key"], group_size="size").collect(),
        expected,
    )


def test_row_numbers_are_stable_across_task_retries(spark, as_if_huge):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("This failure stands in for a lost executor.")

    numbered = number_rows(
        spark.range(200).mapInArrow(fail_once, "id bigint"), [desc("id")], "no"
    )
    result = numbered.mapInArrow(fail_once, numbered.schema)
    assert_same_rows(result.collect(), [(value, 200 - value) for value in range(200)])
