from datetime import datetime

from pyspark.sql.functions import col, lit, pmod

from portal_uptake.jobs.master_store import MasterStore
from portal_uptake.jobs.patient_store import PatientStore
from portal_uptake.plans.patients import load_patients
from portal_uptake.sources.stored_tables import MergeOnReadTable
from portal_uptake.sources.tables import read_encounter_rows, read_update_rows
from portal_uptake.sql_definitions import load_sql_definition
from tests.made_up import SKEWED_ID
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    max_rows_per_task,
    sql_rows,
    stages_of,
)


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    updates_df = read_update_rows(spark, odd_dir)
    bucket = pmod("source_order", lit(3))
    store = PatientStore(spark, str(tmp_path))
    store.create_once(load_patients(spark, odd_dir))
    for batch_no in (0, 1, 2, 1):
        store.merge(batch_no, updates_df.filter(bucket == batch_no))
    assert (
        store.read_quarantine().count()
        == updates_df.count() - len(sql_rows("cleaned_updates", odd_dir))
        > 0
    )

    store.merge(3, updates_df.filter(bucket == 0))
    assert_matches_sql(store.read(), load_sql_definition("latest_versions"), odd_dir)


def test_incremental_master_matches_full_rebuild(spark, odd_dir, tmp_path, monkeypatch):
    # Compact once after three batches, so the last two are merged on read.
    monkeypatch.setattr(MergeOnReadTable, "REWRITE_AT_SHARE", 1000)
    monkeypatch.setattr(MergeOnReadTable, "REWRITE_AT_BATCHES", 3)
    encounters_df = read_encounter_rows(spark, odd_dir)
    orders = sorted(row.source_order for row in encounters_df.collect())
    batches = [orders[:1], orders[1:2], orders[2:700], orders[700:1500], orders[1500:]]

    MasterStore(spark, str(tmp_path)).create_once(load_patients(spark, odd_dir))
    for batch_no in (0, 1, 2, 2, 3, 4, 3):
        batch_df = encounters_df.filter(
            col("source_order").between(batches[batch_no][0], batches[batch_no][-1])
        )
        MasterStore(spark, str(tmp_path)).add(batch_no, batch_df)
    assert_matches_sql(
        MasterStore(spark, str(tmp_path)).read(),
        load_sql_definition("patient_master"),
        odd_dir,
    )


def test_merge_parallelism_scales_with_master_size(
    spark, tmp_path, monkeypatch, task_limit
):
    monkeypatch.setattr(MergeOnReadTable, "REWRITE_AT_SHARE", 1000)
    encounters_df = spark.range(3000).selectExpr(
        "id AS source_order", "string(id) AS patient_id"
    )
    store = MasterStore(spark, str(tmp_path))
    actual = []
    store.create_once(encounters_df.select("patient_id"))
    store.add(0, encounters_df)
    stages = stages_of(spark, lambda: actual.extend(store.read().collect()))
    assert max_rows_per_task(stages) <= 2 * task_limit
    assert_same_rows(actual, [(f"{n}", 1, None, "1") for n in range(3000)])


def test_later_batches_reuse_first_date_format(spark, odd_dir, tmp_path):
    MasterStore(spark, str(tmp_path)).create_once(load_patients(spark, odd_dir))
    for batch_no, text in enumerate(["1/2/2024", "2024-06-01", "1/1/2020"]):
        batch_df = spark.createDataFrame(
            [(batch_no, SKEWED_ID, text)], ["source_order", "patient_id", "enc_date"]
        )
        MasterStore(spark, str(tmp_path)).add(batch_no, batch_df)
    actual = (
        MasterStore(spark, str(tmp_path)).read().filter("encounter_count > 0").collect()
    )
    assert [patient[-3:] for patient in actual] == [(3, datetime(2024, 1, 2), "2-3")]
