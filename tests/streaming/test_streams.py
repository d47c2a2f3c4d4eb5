"""Test that each stream matches the equivalent batch result across stops, failures and restarts."""

from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.csv
import pytest
from pyspark.errors import StreamingQueryException

from portal_uptake.plans.patients import clean_patients, load_patients
from portal_uptake.plans.summaries import STUDY_SUMMARIES
from portal_uptake.session import temporary_settings
from portal_uptake.sources.stored_tables import BatchStore
from portal_uptake.sql_definitions import load_sql_definition
from portal_uptake.streaming.base import (
    ENCOUNTER_SCHEMA,
    UPDATE_SCHEMA,
    read_landed_csv,
    watch_files,
    watch_parquet,
)
from portal_uptake.streaming.first_seen import (
    CleanPatientStream,
    DistinctEncounterStream,
)
from portal_uptake.streaming.master import MasterStream
from portal_uptake.streaming.summaries import SummaryStream
from portal_uptake.streaming.weekly import WeeklyEncounterStream
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_rows,
    max_rows_per_task,
    compute_activation_rate,
    sql_rows,
    stages_of,
)

SOURCES = {
    "patients_raw": watch_files,
    "patient_updates": partial(watch_parquet, schema=UPDATE_SCHEMA),
    "encounters_raw": partial(watch_parquet, schema=ENCOUNTER_SCHEMA),
}


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that streams a table as three files, injecting a failure after the second batch's first write."""
    write_once = BatchStore.write_once
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_crash(store, batch_no, df):
        write_once(store, batch_no, df)
        raise OSError("made-up crash")

    def run_stream(stream_cls, table, *args):
        open_stream = partial(stream_cls, spark, tmp_path / "stream", *args)
        for i, rows in enumerate(
            made_up.split_into_batches(made_up.make_edge_case_tables()[table])
        ):
            if table == "patients_raw":
                pyarrow.csv.write_csv(
                    pa.Table.from_pylist(rows, made_up.SCHEMAS[table]),
                    input_dir / f"{i}.csv",
                )
            else:
                made_up.write_rows(input_dir / f"{i}.parquet", table, rows)
            if i == 1:
                stream = open_stream()
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(BatchStore, "write_once", write_and_crash)
                    stream.start(SOURCES[table](spark, input_dir)).awaitTermination()
            open_stream().start(
                SOURCES[table](spark, input_dir), state_partitions=2
            ).awaitTermination()
        return open_stream()

    return run_stream


def test_each_patient_is_appended_once(feed, odd_dir):
    assert_matches_sql(
        feed(CleanPatientStream, "patients_raw").read(),
        load_sql_definition("kept_rows"),
        odd_dir,
    )


def test_lf_and_crlf_files_parse_identically(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    header = ",".join(made_up.SCHEMAS["patients_raw"].names)
    for i, line_ending in enumerate(["\n", "\r\n"]):
        record = f'{i},{i},Activated,,,"two\r\nlines","two\nlines",,Male,5\'11"'
        (tmp_path / "inbox" / f"site [{i}].csv").write_bytes(
            f"{header}{line_ending}{record}{line_ending}".encode()
        )
    stream = CleanPatientStream(spark, tmp_path / "stream")
    stream.start(watch_files(spark, tmp_path / "inbox")).awaitTermination()
    actual = (
        stream.read()
        .select("patient_id", "omb_race", "omb_ethnicity", "sex_assigned_at_birth")
        .collect()
    )
    assert sorted(actual) == [
        (patient_id, "two\r\nlines", "two\nlines", "Male") for patient_id in "01"
    ]

    (tmp_path / "inbox" / "other.csv").write_text("source_order,name\n")
    with pytest.raises(StreamingQueryException, match="other.csv"):
        stream.start(watch_files(spark, tmp_path / "inbox")).awaitTermination()


def test_large_landed_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n,note\n" + '1,"two\nlines"\n' * 3000)
    batch_df = spark.createDataFrame([(str(tmp_path / "large.csv"),)], "path string")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        partition_ids = (
            read_landed_csv(spark, batch_df, "n int, note string")
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == 3000 and len(set(partition_ids)) >= 10


@pytest.mark.parametrize("kind", [SummaryStream, WeeklyEncounterStream])
def test_small_batch_avoids_shuffling_full_patient_table(spark, tmp_path, kind):
    patients_df = spark.range(5000).selectExpr(
        "id AS source_order",
        "string(id) AS patient_id",
        "'Activated' AS portal_status",
        "string(id % 9) AS omb_race",
    )
    stream = kind(spark, tmp_path, clean_patients(patients_df))
    if kind is SummaryStream:
        batch_df = stream.transform(
            spark.createDataFrame(
                [(1, *"7xxxxxxxx", datetime(2024, 1, 1))], UPDATE_SCHEMA
            )
        )
    else:
        batch_df = spark.sql(
            "SELECT DATE '2024-01-01' AS week_start, '7' AS patient_id, true AS counted, true AS is_new"
        )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = stages_of(spark, lambda: stream.store(batch_df, 0))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


@pytest.mark.parametrize("kind", [DistinctEncounterStream, WeeklyEncounterStream])
def test_large_batch_aggregation_uses_more_tasks_than_state_partitions(
    spark, tmp_path, task_limit, kind
):
    # As in a running stream, only the batch's session uses the two state partitions. Stored tables use a separate session.
    table_session = spark.newSession()
    table_session.conf.set("spark.sql.shuffle.partitions", "16")
    table_session.conf.set("spark.sql.adaptive.enabled", "false")
    batch_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS source_order", "string(id % 3000) AS patient_id"
    )
    batch_df = batch_df.selectExpr("*", "source_order >= 3000 AS is_new")
    if kind is DistinctEncounterStream:
        stream, expected = kind(table_session, tmp_path), [
            (f"{n}", "e", n, None) for n in range(3000)
        ]
        extra_columns = [
            "'e' AS encounter_key",
            "CAST(NULL AS timestamp_ntz) AS enc_date",
            "'soon' AS date_text",
        ]
    else:
        stream = kind(
            table_session,
            tmp_path,
            table_session.sql("SELECT '7' AS patient_id, 1 AS activated_flag"),
        )
        week_start = datetime(2024, 1, 1).date()
        expected = [
            (week_start, "activated", 1, 1),
            (week_start, "unlisted", 2999, 2999),
        ]
        extra_columns = [f"DATE '{week_start}' AS week_start", "NOT is_new AS counted"]
    stages = stages_of(
        spark, lambda: stream.store(batch_df.selectExpr("*", *extra_columns), 0)
    )
    assert max_rows_per_task(stages) <= 2 * task_limit
    assert_same_rows(stream.read().collect(), expected)


def test_deduplicates_across_back_to_back_micro_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i, keys in enumerate(["a", "ab", "", "abc"]):
        rows = [
            {"source_order": i, "patient_durable_key": "1", "encounter_key": key}
            for key in keys
        ]
        made_up.write_rows(tmp_path / "inbox" / f"{i}.parquet", "encounters_raw", rows)
    stream = DistinctEncounterStream(spark, tmp_path / "stream")
    source_df = SOURCES["encounters_raw"](
        spark, tmp_path / "inbox", maxFilesPerTrigger="1"
    )
    stream.start(source_df, state_partitions=2).awaitTermination()
    assert sorted(row.encounter_key for row in stream.read().collect()) == [
        "a",
        "b",
        "c",
    ]


def test_master_stream_counts_each_row_exactly_once(spark, feed, odd_dir):
    stream = feed(MasterStream, "encounters_raw", load_patients(spark, odd_dir))
    assert_matches_sql(stream.read(), load_sql_definition("patient_master"), odd_dir)


def test_summaries_update_when_patients_change_groups(spark, feed, odd_dir):
    expected = [
        (
            dimension,
            label,
            sum(patient.patient_id is not None for patient in patients),
            compute_activation_rate(patients),
        )
        for dimension in STUDY_SUMMARIES.values()
        for (label,), patients in group_rows(
            sql_rows("latest_versions", odd_dir), dimension
        ).items()
    ]
    assert_same_rows(
        feed(SummaryStream, "patient_updates", load_patients(spark, odd_dir))
        .read()
        .collect(),
        expected,
    )


def test_deduplicates_encounters_and_quarantines_rows_with_null_keys(feed, odd_dir):
    rows_by_key = group_rows(
        sql_rows("clean_encounters", odd_dir), "patient_id", "encounter_key"
    )
    first_rows = [
        min(rows, key=lambda row: row.source_order)
        for key, rows in rows_by_key.items()
        if None not in key
    ]
    stream = feed(DistinctEncounterStream, "encounters_raw")
    assert_same_rows(
        stream.read().collect(),
        [
            (row.patient_id, row.encounter_key, row.source_order, row.enc_date)
            for row in first_rows
        ],
    )
    assert_same_rows(
        stream.read_quarantine().select("source_order").collect(),
        [
            (row.source_order,)
            for key, rows in rows_by_key.items()
            if None in key
            for row in rows
        ],
    )


def test_late_arriving_rows_update_weekly_aggregates(spark, feed, odd_dir):
    patients = sql_rows("patients_clean", odd_dir)
    cohorts = {
        patient.patient_id: "activated" if patient.activated_flag else "not activated"
        for patient in patients
    }
    weekly_groups = defaultdict(list)
    for row in sql_rows("clean_encounters", odd_dir):
        if row.patient_id is not None and row.enc_date:
            week_start = row.enc_date.date() - timedelta(days=row.enc_date.weekday())
            weekly_groups[week_start, cohorts.get(row.patient_id, "unlisted")].append(
                row
            )
    expected = [
        (
            *key,
            sum(row.encounter_key is not None for row in rows),
            len(group_rows(rows, "patient_id")),
        )
        for key, rows in weekly_groups.items()
    ]
    stream = feed(
        WeeklyEncounterStream, "encounters_raw", load_patients(spark, odd_dir)
    )
    assert_same_rows(stream.read().collect(), expected)
