"""Test helpers for comparing tables and running the SQL definitions."""

import math
import uuid
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import Row

from portal_uptake.sql_definitions import load_sql_definition


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return a dict mapping each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(df["value"])).collect())


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result of ``sql`` over the tables in ``data_dir``."""
    actual = df.toArrow()
    expected = _run_sql(sql, data_dir)
    schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert schema == expected_schema, f"{schema} instead of {expected_schema}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def sql_rows(name, data_dir):
    """Run the named SQL definition over the tables in ``data_dir`` and return its rows."""
    return [
        Row(**row) for row in _run_sql(load_sql_definition(name), data_dir).to_pylist()
    ]


def stages_of(spark, action):
    """Run ``action`` and return the metrics for each stage of its Spark jobs, such as ``inputRecords()``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Skipped stages may already have been evicted from Spark's status store.
    return [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def max_rows_per_task(stages):
    """Return the highest mean number of rows read per task across aggregation, sort and join stages."""
    buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
    return max(
        (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
        for stage in buffering_stages
    )


def group_rows(rows, *columns):
    """Group rows into lists keyed by the tuple of their values in ``columns``."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups


def compute_activation_rate(patients):
    return sum(patient.activated_flag for patient in patients) / len(patients)


@cache
def _run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row):
    return [
        f"{round(value, 6) + 0.0}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
