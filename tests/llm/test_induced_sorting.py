"""Check suffix order and longest common prefix (LCP) lengths against naive sorting, in memory and on disk."""

from contextlib import closing
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from portal_uptake.llm.induced_sorting import sort_suffixes_descending
from portal_uptake.llm.spilling_queue import SpillingQueue, SpillSpace

RNG = np.random.default_rng(0)


def fibonacci_word(min_length):
    """Return a Fibonacci word, the worst case for recursion depth."""
    previous, word = [1], [0]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize("memory_bytes", [64, 10**8])
def test_matches_naive_sort_on_small_texts(tmp_path, memory_bytes):
    texts = [
        [],
        [7],
        [0] * 90,
        list(range(50)),
        list(range(50))[::-1],
        list(b"mississippi") * 9,
        fibonacci_word(600),
    ]
    texts += [
        RNG.integers(0, alphabet_size, length).tolist()
        for alphabet_size in (2, 3, 300)
        for length in range(2, 200, 23)
    ]
    for text in texts:
        suffix_order = sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        lcps = [
            0,
            *(
                len(commonprefix([text[a:], text[b:]]))
                for a, b in pairwise(suffix_order)
            ),
        ]
        batches = sort_suffixes_descending(
            np.array(text), SpillSpace(str(tmp_path), memory_bytes)
        )
        assert [pair for batch in batches for pair in zip(*batch)] == list(
            zip(suffix_order, lcps)
        )
    assert not list(tmp_path.iterdir())


def test_sort_spills_when_tuples_far_exceed_memory_limit(tmp_path):
    symbols = RNG.choice(3, 400_000, p=[0.6, 0.3, 0.1]).astype(np.uint8)
    text, actual, spilled = symbols.tobytes(), [], False
    for positions, lcps in sort_suffixes_descending(
        symbols, SpillSpace(tmp_path.as_uri(), 96_000)
    ):
        actual += zip(positions.tolist(), lcps.tolist())
        spilled = spilled or any(tmp_path.iterdir())
    assert spilled and not list(tmp_path.iterdir())
    assert sorted(position for position, _ in actual) == list(range(len(text)))
    for (a, _), (b, lcp) in pairwise(actual):
        assert (
            text[a : a + lcp] == text[b : b + lcp]
            and text[a : a + lcp + 1] > text[b : b + lcp + 1]
        )


def test_queue_is_stable_across_spills(tmp_path):
    tuples = np.column_stack([RNG.zipf(1.5, 100_000) % 500, np.arange(100_000)])
    with closing(
        SpillingQueue(np.bincount(tuples[:, 0]), SpillSpace(str(tmp_path), 50_000))
    ) as queue:
        for batch in np.split(tuples, 100):
            queue.push(batch)
        popped = []
        while (batch := queue.pop()) is not None:
            popped += batch.tolist()
    assert popped == sorted(tuples.tolist())
