"""Test the per-key sequence operators against plain Python reference implementations."""

import random
from itertools import groupby

import pytest

from portal_uptake.operators.as_of import join_as_of
from portal_uptake.operators.runs import find_runs
from portal_uptake.operators.slices import SLICE_COLUMN, Slicer
from tests.support import assert_same_rows


def make_histories(change_rate):
    """Generate (key, time, value) rows in time order per key. Every second key starts with a null time."""
    rng, rows = random.Random(3), []
    for key_index, length in enumerate([300, 40, 40, 3, 1, 1]):
        value = "a"
        for time in [None] * (key_index % 2) + sorted(
            rng.sample(range(100, 900), length)
        ):
            value = rng.choice("abc") if rng.random() < change_rate else value
            rows.append((f"key {key_index}", time, value))
    return rows


def test_slicer_preserves_order_and_splits_hot_key(spark, as_if_huge):
    df = spark.createDataFrame(make_histories(0), "key string, time int, value string")
    hot_key_df = (
        Slicer.fit(df, "key", ["time"])
        .all_rows(df)
        .filter("key = 'key 0'")
        .orderBy("time")
    )
    slices = [row[SLICE_COLUMN] for row in hot_key_df.collect()]
    assert len(slices) == 300 and slices == sorted(slices)
    assert max(map(slices.count, slices)) < 60


@pytest.mark.parametrize("change_rate", [0.03, 0.7])
def test_find_runs_matches_reference(spark, change_rate, at_any_size):
    rows, expected = make_histories(change_rate), []
    for key, history in groupby(rows, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(history, key=lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, i + 1, run[0][2], run[0][1], end_times[i], len(run))
            for i, run in enumerate(runs)
        ]
    df = spark.createDataFrame(rows, "key string, time int, value string")
    assert_same_rows(
        find_runs(df, key="key", time="time", value="value").collect(), expected
    )


def test_as_of_join_matches_reference(spark, at_any_size):
    rng = random.Random(4)
    versions = [*make_histories(0.7), (None, None, "of nobody")]
    keys = [
        "key 0",
        "key 3",
        "key 3",
        "key 1",
        "key 2",
        "key 4",
        "key 5",
        "stranger",
        None,
    ]
    events = [
        (i, rng.choice(keys), rng.choice([None, *range(0, 1000, 20)]))
        for i in range(900)
    ]
    events += [(-1 - i, key, time) for i, (key, time, _) in enumerate(versions)]

    def get_version_as_of(key, time):
        if key is None or time is None:
            return None, None
        matches = [
            (since, value)
            for join_key, since, value in versions
            if join_key == key and (since or 0) <= time
        ]
        return matches[-1] if matches else (None, None)

    joined = join_as_of(
        spark.createDataFrame(events, "event bigint, key string, time int"),
        spark.createDataFrame(versions, "key string, since int, value string"),
        key="key",
        event_id="event",
        event_time="time",
        version_time="since",
    )
    assert_same_rows(
        joined.collect(), [(*event, *get_version_as_of(*event[1:])) for event in events]
    )
