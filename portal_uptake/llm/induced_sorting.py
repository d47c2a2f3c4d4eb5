"""Induced suffix sorting with disk-backed priority queues (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. S-type suffixes that follow an L-type
suffix are the seeds, also known as leftmost S-type (LMS) suffixes. They are sorted by recursing on a reduced text of at
most half the length. An ascending scan then induces the order of the L-type suffixes from the seeds, and a descending
scan induces the order of the S-type suffixes. Each queue entry also carries the length of its suffix's longest common
prefix (LCP) with its neighbour. The recursion stops once the text can be sorted within the memory budget.

The text and the ranks of the seed substrings are held in memory. The suffix and LCP arrays are not: they exist only as
streams of batches and as queue entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from portal_uptake.llm.arrays import mark_run_starts, stable_argsort
from portal_uptake.llm.spilling_queue import RunLists, SpillingQueue, SpillSpace

# Suffix positions, and the LCP length of each suffix with its predecessor in the stream.
Batch = tuple[np.ndarray, np.ndarray]

_INT32_MAX = np.iinfo(np.int32).max
_BATCH_ROWS = 32_768
_DOUBLING_BYTES_PER_NAME = 40


def sort_suffixes_descending(
    symbols: np.ndarray, spill_space: SpillSpace
) -> Iterator[Batch]:
    """Yield all suffixes in descending order. The text must be fewer than 2**30 small non-negative integers."""
    if not len(symbols):
        return
    # Append a sentinel that sorts before every other symbol.
    text = np.append(symbols.astype(np.int32), np.int32(-1))
    diff_signs = np.sign(np.diff(text)).astype(np.int8)
    run_ends = np.flatnonzero(diff_signs)
    is_s = np.repeat(diff_signs[run_ends] > 0, np.diff(run_ends, prepend=-1))
    del diff_signs, run_ends

    seeds = _sort_seeds_ascending(
        text, np.flatnonzero(is_s[1:] & ~is_s[:-1]).astype(np.int32) + 1, spill_space
    )
    scanned = _induce(text, seeds, ~is_s, spill_space, rising=True)
    l_suffixes = (
        (positions[~is_s[positions]], lcp[~is_s[positions]])
        for positions, lcp in scanned
    )
    yield from _induce(
        text, _reverse_batches(l_suffixes, spill_space), is_s, spill_space, rising=False
    )


def _sort_seeds_ascending(
    text: np.ndarray, seeds: np.ndarray, spill_space: SpillSpace
) -> Iterator[Batch]:
    """Sort the seeds by suffix-sorting the reduced text formed from their substring ranks."""
    if not len(seeds):
        return
    ranks = _rank_seed_substrings(text, seeds)
    if (
        ranks.max() + 1 == len(seeds)
        or _DOUBLING_BYTES_PER_NAME * len(ranks) <= spill_space.memory_bytes
    ):
        batches = _sort_by_prefix_doubling(ranks)
    else:
        batches = _reverse_batches(
            sort_suffixes_descending(ranks, spill_space), spill_space
        )
    last_position = len(text) - 1
    for seed_indices, reduced_lcp in batches:
        positions = seeds[seed_indices]
        min_lcp = seeds[seed_indices + reduced_lcp] - positions
        yield positions, _extend_common_prefixes(
            text, positions, np.append(last_position, positions[:-1]), min_lcp
        )
        last_position = positions[-1]


def _sort_by_prefix_doubling(symbols: np.ndarray) -> Iterator[Batch]:
    """Sort suffixes in memory by prefix doubling. The last symbol must be unique."""
    ranks = np.zeros_like(symbols)
    tied = _refine_ranks(ranks, np.arange(len(symbols), dtype=np.int32), symbols)
    depth = 1
    while len(tied):
        keys = (
            np.cumsum(mark_run_starts(ranks[tied])) * len(symbols) + ranks[tied + depth]
        )
        tied = _refine_ranks(ranks, tied, keys)
        depth = 2 * depth
    text = np.append(symbols, np.int32(-1))
    suffix_array = np.full(len(symbols) + 1, len(symbols))
    suffix_array[ranks + 1] = np.arange(len(symbols))
    for start in range(0, len(symbols), _BATCH_ROWS):
        chunk = suffix_array[start : start + _BATCH_ROWS + 1]
        yield chunk[1:], _extend_common_prefixes(
            text, chunk[1:], chunk[:-1], np.zeros(len(chunk) - 1, np.int32)
        )


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` in place and return the indices that remain tied.

    An item's rank is the number of smaller items. ``keys`` must preserve the existing rank order.
    """
    order = stable_argsort(keys)
    tied, splits, indices = (
        tied[order],
        mark_run_starts(keys[order]),
        np.arange(len(tied), dtype=np.int32),
    )
    ranks[tied] += np.maximum.accumulate(indices * splits) - np.maximum.accumulate(
        indices * mark_run_starts(ranks[tied])
    )
    return tied[~(splits & np.append(splits[1:], True))]


def _rank_seed_substrings(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Assign dense ranks to the substrings between consecutive seeds, comparing a few symbols per pass.

    A substring must sort after any longer substring that starts with it, so the padding exceeds every other symbol.
    """
    ends = np.append(seeds[1:], np.int32(len(text) - 1))
    padding = int(text.max()) + 2
    symbol_bits = padding.bit_length()
    ranks = np.zeros(len(seeds), np.int32)
    tied = np.arange(len(seeds), dtype=np.int32)
    depth = 0
    while len(tied):
        keys = np.cumsum(mark_run_starts(ranks[tied])) - 1
        starts, stops = seeds[tied], ends[tied]
        for _ in range(
            max(
                (63 - len(tied).bit_length() - int(keys[-1]).bit_length())
                // symbol_bits,
                1,
            )
        ):
            keys <<= symbol_bits
            keys |= np.where(
                starts + depth <= stops,
                text.take(starts + depth, mode="clip") + 1,
                padding,
            )
            depth += 1
        tied = _refine_ranks(ranks, tied, keys)
        tied = tied[seeds[tied] + depth <= ends[tied] + 1]
    rank_used = np.zeros(len(seeds), bool)
    rank_used[ranks] = True
    return (np.cumsum(rank_used, dtype=np.int32) - 1)[ranks]


def _induce(
    text: np.ndarray,
    sorted_batches: Iterable[Batch],
    inducible: np.ndarray,
    spill_space: SpillSpace,
    rising: bool,
) -> Iterator[Batch]:
    """Scan the input suffixes in order, merging in each ``inducible`` suffix that precedes a scanned one in the text.

    Queue entries are keyed by first symbol, with induced suffixes ahead of input suffixes. Suffixes with the same first
    symbol are emitted in the order their successors were scanned, which is also their sorted order.
    """
    suffix_keys = 2 * (text[:-1] if rising else text.max() - text[:-1]) + ~inducible
    induced_keys = np.append(
        np.int32(_INT32_MAX), np.where(inducible, suffix_keys, np.int32(_INT32_MAX))
    )
    bucket_sizes = np.bincount(suffix_keys)
    minima = _ScanMinima(len(bucket_sizes))
    last_key, last_position = -1, len(text) - 1

    with closing(SpillingQueue(bucket_sizes, spill_space)) as queue:
        if rising:
            queue.push(np.array([[suffix_keys[-1], len(suffix_keys) - 1, 0]], np.int32))
        for positions, lcp in sorted_batches:
            queue.push(np.column_stack([suffix_keys[positions], positions, lcp]))

        while (entries := queue.pop()) is not None:
            # Stop at the first entry that must come after a newly induced suffix.
            new_keys = induced_keys[entries[:, 1]]
            count = len(entries) - np.count_nonzero(
                entries[1:, 0] > np.minimum.accumulate(new_keys[:-1])
            )
            queue.put_back(entries[count:])
            keys, positions, lcp = entries[:count].T.copy()

            # A stored LCP is relative to the previous entry with the same key, so compute it for each key's first entry.
            starts = np.flatnonzero(keys != np.append(last_key, keys[:-1]))
            neighbours = np.where(starts > 0, positions[starts - 1], last_position)
            lcp[starts] = _extend_common_prefixes(
                text, positions[starts], neighbours, np.zeros(len(starts), np.int32)
            )

            sources = np.flatnonzero(new_keys[:count] != _INT32_MAX)
            sources = sources[stable_argsort(new_keys[sources])]
            new_lcp = minima.since_previous(lcp, sources, new_keys[sources]) + 1
            queue.push(
                np.column_stack([new_keys[sources], positions[sources] - 1, new_lcp])
            )
            last_key, last_position = keys[-1], positions[-1]
            yield positions, lcp


class _ScanMinima:
    """Streaming range-minimum queries: the LCP of two scanned suffixes is the minimum adjacent LCP between them."""

    def __init__(self, keys: int) -> None:
        self._scanned = 0
        self._last_source = np.full(keys, -1)
        # Monotonic stack: only values smaller than all later ones are needed, along with their scan positions.
        self._places = np.empty(0, np.int64)
        self._values = np.empty(0, np.int32)

    def since_previous(
        self, lcp: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return each source's LCP with the previous one to induce the same key. ``sources`` must be grouped by key."""
        values = np.concatenate([self._values, lcp])
        scan_positions = np.concatenate(
            [self._places, np.arange(self._scanned, self._scanned + len(lcp))]
        )
        ends = len(self._values) + sources
        starts = np.append(0, ends + 1)[:-1]
        is_key_start = mark_run_starts(keys)
        starts[is_key_start] = np.searchsorted(
            self._places, self._last_source[keys[is_key_start]], side="right"
        )

        is_key_end = np.roll(is_key_start, -1)
        self._last_source[keys[is_key_end]] = self._scanned + sources[is_key_end]
        self._scanned += len(lcp)
        keep_mask = np.append(
            values[:-1] < np.minimum.accumulate(values[:0:-1])[::-1], True
        )
        self._places, self._values = scan_positions[keep_mask], values[keep_mask]
        return _range_minima(values, starts, ends)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        n_ranges = len(values) - (1 << level) + 1
        np.minimum(
            table[level - 1, :n_ranges],
            table[level - 1, half : half + n_ranges],
            out=table[level, :n_ranges],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _extend_common_prefixes(
    text: np.ndarray, positions: np.ndarray, neighbours: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Extend the known prefix lengths in ``lcp`` in place, up to the first mismatch."""
    active = np.arange(len(lcp))
    left = positions + lcp
    right = neighbours + lcp
    offset = 0
    while len(active):
        matching = np.flatnonzero(text[offset:].take(left) == text[offset:].take(right))
        active = active.take(matching)
        left = left.take(matching)
        right = right.take(matching)
        offset = offset + 1
        lcp[active] += 1
    return lcp


def _reverse_batches(
    batches: Iterable[Batch], spill_space: SpillSpace
) -> Iterator[Batch]:
    with closing(RunLists(spill_space)) as stack:
        for positions, lcp in batches:
            if len(positions):
                stack.add(0, np.column_stack([positions, lcp]))
        boundary_lcp = np.int32(0)
        while stack.has_runs(0):
            positions, lcp = stack.take(0, front=False)[::-1].T
            yield positions, np.append(boundary_lcp, lcp[:-1])
            boundary_lcp = lcp[-1]
