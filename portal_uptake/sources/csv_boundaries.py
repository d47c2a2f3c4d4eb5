"""Detect CSV record boundaries within an input split. Field parsing is left to Spark.

A quote opens a quoted field only as the field's first character, so the quote in ``height 5'11"`` is a literal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_COLUMNS = ["file_no", "piece_no", "offset", "length"]

_QUOTED = r'(?:[^"]|"")*'
_UNQUOTED = r'(?:[^,"][^,]*)?'
_FIELDS_THEN_OPEN_QUOTE = rf'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}\z'
# Patterns for a line that ends inside quotes: the first assumes it starts outside quotes, the second inside.
_ENDS_INSIDE = (
    rf"\A{_FIELDS_THEN_OPEN_QUOTE}",
    rf'\A{_QUOTED}(?:\z|"{_UNQUOTED},{_FIELDS_THEN_OPEN_QUOTE})',
)


class SplitScanner:
    """Scans a split's lines for record boundaries, given an assumed initial quote state.

    ``records`` counts the records that end in the split. ``head`` is the end of a record from an earlier split, and
    ``tail`` is the start of one that continues into the next. Each is set to None if it exceeds ``max_edge_bytes``.
    """

    def __init__(
        self, starts_inside: bool, max_edge_bytes: float = float("inf")
    ) -> None:
        self.ends_inside = self._awaits_head = starts_inside
        self.records = 0
        self.head: bytes | None = b""
        self.tail: bytes | None = b""
        self._max_edge_bytes = max_edge_bytes

    def feed(self, lines: pa.Array) -> pa.Array:
        """Consume the next batch of lines and return the newly completed records that lie entirely in this split."""
        in_quotes = _ends_inside_quotes(lines, self.ends_inside)
        end_offsets = np.flatnonzero(~in_quotes) + 1
        record_texts = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, end_offsets, len(lines)], lines), b"\n"
        )
        completed = record_texts[:-1]
        if len(completed):
            first_record = (
                None if self.tail is None else self.tail + completed[0].as_py()
            )
            completed, self.tail = (
                pa.concat_arrays(
                    [pa.array([first_record], pa.binary()), completed[1:]]
                ),
                b"",
            )
            completed = completed.filter(
                pc.invert(pc.is_in(completed, pa.array([b"", b"\r"])))
            )
            self.records += len(completed)
            if self._awaits_head:
                self.head, completed, self._awaits_head = (
                    self._if_small(first_record),
                    completed[1:],
                    False,
                )
        self.ends_inside = bool(in_quotes[-1])
        if self.ends_inside and self.tail is not None:
            self.tail = self._if_small(self.tail + record_texts[-1].as_py() + b"\n")
        return completed

    def _if_small(self, fragment: bytes | None) -> bytes | None:
        return (
            fragment
            if fragment is not None and len(fragment) <= self._max_edge_bytes
            else None
        )


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group a partition's rows by split, yielding each split's metadata columns and its ``line`` arrays."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_changed = np.any(
                [np.diff(batch[name]) != 0 for name in SPLIT_COLUMNS], axis=0
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(split_changed) + 1, len(batch)]
            ):
                yield batch[start:end]

    for split, split_batches in groupby(
        slice_batches(), lambda batch: batch.drop_columns("line")[:1].to_pylist()[0]
    ):
        yield split, (batch["line"] for batch in split_batches)


def _ends_inside_quotes(lines: pa.Array, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. Each line preserves, toggles or overwrites the quote state."""
    from_outside, from_inside = (
        np.asarray(pc.match_substring_regex(lines, pattern)) for pattern in _ENDS_INSIDE
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_overwrite_pos = np.maximum.accumulate(
        (from_outside == from_inside) * np.arange(1, len(lines) + 1)
    )
    return (
        np.append(starts_inside, from_outside ^ toggle_parity)[last_overwrite_pos]
        ^ toggle_parity
    )
