"""Tests for array packing, and for aggregations and joins on packed keys."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from portal_uptake.llm.arrays import hash_strings, stable_argsort
from portal_uptake.llm.packed_tables import (
    combine_entries,
    to_count_entries,
    look_up,
    with_block_id,
    pack,
    reduce_by_key,
    unpack,
)
from portal_uptake.session import ROWS_PER_TASK, store, temporary_settings

RNG = np.random.default_rng(0)


@pytest.mark.parametrize(
    "array",
    [
        np.zeros((0, 5), np.int64),
        np.zeros((2, 0), np.int64),
        np.zeros((1, 9), np.int64),
        np.array([[1, 1, 2**63 - 1], [-1, 0, -(2**63)]]),
        np.array([[0.0, 0.5, np.inf], [-1e-300, 3.0, 7.0]]),
        RNG.integers(0, 70_000, (50, 3)).T,
    ],
)
def test_pack_unpack_round_trip(array):
    np.testing.assert_array_equal(unpack(pack(array)), array, strict=True)


def test_string_hashes_use_full_content_and_ignore_array_position():
    strings = [
        "",
        *(
            "a" * left + char + "a" * right
            for char in "b\x00é"
            for left in range(45)
            for right in range(45)
        ),
    ]
    hashes = hash_strings(pa.array(strings))
    assert len(set(hashes)) == len(strings)
    np.testing.assert_array_equal(
        hash_strings(pa.array(["x", *strings[::-1]])[1:]), hashes[::-1]
    )


@pytest.mark.parametrize("highest", [1, 5, 2**16, 2**17, 2**40, 2**63 - 1])
def test_sorts_and_counts_keys_of_any_bit_width(highest):
    keys = RNG.choice(RNG.integers(0, highest, 6), (3, 2000))
    np.testing.assert_array_equal(
        stable_argsort(keys[0]), np.argsort(keys[0], kind="stable")
    )
    distinct_keys, (counts,) = combine_entries(to_count_entries(keys))
    assert list(zip(zip(*distinct_keys), counts)) == sorted(Counter(zip(*keys)).items())


def test_sorts_wide_keys_that_differ_only_in_low_bits():
    keys = RNG.integers(0, 3, 5000) << 61 | RNG.integers(0, 50, 5000)
    np.testing.assert_array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


def test_lookup_supports_composite_keys_wider_than_int64(spark):
    keys = RNG.choice(RNG.integers(0, 2**63 - 1, 5), (3, 400))
    blocks_df = store(
        with_block_id(spark.createDataFrame([(pack(keys),)], "keys binary"))
    )
    table = reduce_by_key(
        blocks_df, lambda block: to_count_entries(unpack(block["keys"])[:, :100]), 100
    )
    result_df = look_up(
        blocks_df,
        [table],
        lambda block: [unpack(block["keys"])],
        lambda _, values: {"n": list(values[0])},
        "n array<long>",
    )
    counts = Counter(zip(*keys[:, :100]))
    assert result_df.first().n == [counts[key] for key in zip(*keys)]


@pytest.mark.parametrize(
    "rows_per_task", [250_000, 25, 4], ids=["direct", "one relay", "two relays"]
)
def test_lookup_returns_correct_counts_with_direct_and_multi_hop_routing(
    spark, rows_per_task
):
    rows = [
        (RNG.zipf(1.6, (2, size)) % 50, RNG.zipf(1.6, (2, size % 7)) % 50)
        for size in range(60)
    ]
    blocks_df = spark.createDataFrame(
        [tuple(map(pack, row)) for row in rows], "counted binary, asked binary"
    )
    blocks_df = store(with_block_id(blocks_df))

    def to_half_count_entries(block):
        keys = unpack(block["counted"])[:1]
        return keys, np.full(keys.shape, 0.5)

    with temporary_settings(spark, {ROWS_PER_TASK: str(rows_per_task)}):
        pair_counts = reduce_by_key(
            blocks_df, lambda block: to_count_entries(unpack(block["counted"])), 800
        )
        actual = look_up(
            blocks_df,
            [pair_counts, reduce_by_key(blocks_df, to_half_count_entries, 900)],
            lambda block: [unpack(block["asked"]), unpack(block["asked"])[:1]],
            lambda block, values: {
                "asked": [block["asked"]],
                "pairs": list(values[0]),
                "halves": list(values[1]),
            },
            "asked binary, pairs array<long>, halves array<double>",
        ).collect()

    counts = Counter(key for keys, _ in rows for key in (*zip(*keys), *keys[0]))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.pairs == [counts[pair] for pair in zip(*unpack(row.asked))]
        assert row.halves == [counts[key] / 2 for key in unpack(row.asked)[0]]
