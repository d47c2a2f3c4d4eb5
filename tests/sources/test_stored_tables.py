import pytest
from pyspark.sql import DataFrame

from portal_uptake.sources.stored_tables import BatchStore, MergeOnReadTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_writes_are_idempotent_and_incomplete_batches_are_ignored(
    spark, tmp_path
):
    BatchStore(spark, tmp_path).write_once(0, spark.range(3))
    BatchStore(spark, tmp_path).write_once(1, spark.range(90, 99))
    next(tmp_path.glob("batch-*1-*/_SUCCESS")).unlink()

    store = BatchStore(spark, tmp_path)
    assert ids(store.read()) == [0, 1, 2]
    store.write_once(0, spark.range(50, 60))
    store.write_once(1, spark.range(3, 5))
    assert ids(store.read()) == [0, 1, 2, 3, 4]
    assert ids(store.read_latest()) == [3, 4]


def test_small_batches_do_not_trigger_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, tmp_path, DataFrame.unionByName)
    table.create_once(spark.range(50_000))
    for batch_no in (0, 1, 1, 0):
        table.apply(batch_no, spark.range(1))
    assert table.read().count() == 50_002
    assert len(list((tmp_path / "snapshots").iterdir())) == 1


def test_cleanup_deletes_only_stale_snapshots_from_current_run(spark, tmp_path):
    MergeOnReadTable(spark, tmp_path, DataFrame.unionByName).create_once(spark.range(1))
    table = MergeOnReadTable(spark, tmp_path, DataFrame.unionByName)
    for batch_no in range(3):
        table.apply(batch_no, spark.range(10**batch_no, 10 ** (batch_no + 1)))
    assert ids(table.read()) == list(range(1000))
    assert sorted(BatchStore(spark, tmp_path / "snapshots").folders()) == [0, 2, 3]


def test_raises_on_missing_table_or_skipped_batch(spark, tmp_path):
    table = MergeOnReadTable(spark, tmp_path, DataFrame.unionByName)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_once(spark.range(1))
    with pytest.raises(ValueError, match="expects batch 0"):
        table.apply(1, spark.range(1))
