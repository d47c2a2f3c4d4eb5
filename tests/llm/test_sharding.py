"""Tests for shard balancing, group co-location and slot assignment."""

import random
import zlib

import numpy as np
import pytest

from portal_uptake.llm.queries import balanced_shards
from portal_uptake.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, group_rows


def get_shard_sizes(assignments):
    """Assert that each shard's slots are contiguous and return the sorted shard sizes in bytes."""
    shards = group_rows(assignments, "shard").values()
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows))) for rows in shards
    )
    return sorted(sum(row.size for row in rows) for rows in shards)


def test_differencing_matches_known_results():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0, 0]), sizes)) == [
        8,
        11,
        11,
    ]
    assert partition_by_differencing([5, 5], [0, 10]).tolist() == [0, 0]
    assert partition_by_differencing(sizes, [0]).tolist() == [0] * 5


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(1).sample(range(1, 10**9), 500)
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert (
        np.ptp(np.bincount(partition_by_differencing(sizes, [0] * 8), sizes))
        < np.ptp(greedy_loads) / 10
    )


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir):
    assignments = balanced_shards(spark, sample_dir).collect()
    texts = dict(read_sample_rows(sample_dir))
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert (
        len(get_shard_sizes(assignments)) == 8
        and np.ptp(get_shard_sizes(assignments)) <= 10
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = EDGE_CASE_ROWS + EDGE_CASE_ID_ROWS
    assignments = assign_shards(make_documents_df(spark, rows), 3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded],
    )
    assert len(get_shard_sizes(assignments)) == 3


@pytest.mark.parametrize("copies", [60, 400])
def test_balances_shards_around_skewed_group(spark, as_if_huge, copies):
    texts = [random_text(seed, 1 + seed % 40) for seed in range(600)] + [
        random_text("copied", 30)
    ] * copies
    assignments = assign_shards(
        make_documents_df(spark, enumerate(texts)), 4, groups_per_task=100
    ).collect()
    assert len({row.shard for row in assignments if row.doc_id >= 600}) == 1
    shard_sizes = get_shard_sizes(assignments)
    group_bytes = copies * (len(texts[-1].encode()) + 1)
    assert shard_sizes[2] - shard_sizes[0] <= 30 and shard_sizes[3] <= max(
        shard_sizes[0] + 30, group_bytes
    )


def test_shards_grouped_by_source_are_written_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, random_text(doc_id, 5), f"site{doc_id % 7}") for doc_id in range(50)
    ]
    assignments_df = assign_shards(make_documents_df(spark, rows), 3, group_by="source")
    assert_same_rows(
        assignments_df.collect(),
        assign_shards(
            make_documents_df(spark, rows[::-1], 5), 3, group_by="source"
        ).collect(),
    )
    assert len({(row.doc_id % 7, row.shard) for row in assignments_df.collect()}) == 7
    write_shards(
        make_documents_df(spark, rows), assignments_df, str(tmp_path / "shards")
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows([row[:2] for row in written_rows], [row[:2] for row in rows])
    assert all(
        [row.slot for row in rows] == list(range(len(rows)))
        for rows in group_rows(written_rows, "shard").values()
    )
