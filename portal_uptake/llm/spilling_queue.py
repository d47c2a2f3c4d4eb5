"""Queues of integer tuples that spill to files when they exceed a memory budget."""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict, deque
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from portal_uptake.llm.arrays import mark_run_starts, stable_argsort

_POP_ROWS = 32_768


@dataclass(frozen=True)
class SpillSpace:
    """Spill settings. Each queue buffers up to ``memory_bytes``, then spills to its own subdirectory of ``folder``.

    ``folder`` is a path or a URI that Arrow can open, such as ``hdfs://`` or ``s3a://``.
    """

    folder: str
    memory_bytes: int


class _SpilledRun(NamedTuple):
    path: str
    offset: int
    shape: tuple[int, ...]


class RunLists:
    """Spillable deques of runs (arrays of int32 tuples), keyed by list id. Closing deletes the spill files."""

    def __init__(self, spill_space: SpillSpace) -> None:
        self._space = spill_space
        self._lists: defaultdict[int, deque[np.ndarray | _SpilledRun]] = defaultdict(
            deque
        )
        self._held_bytes = 0
        self._files: fs.FileSystem | None = None
        self._folder = ""

    def has_runs(self, list_id: int) -> bool:
        return bool(self._lists.get(list_id))

    def add(self, list_id: int, run: np.ndarray, front: bool = False) -> None:
        (self._lists[list_id].appendleft if front else self._lists[list_id].append)(
            run.astype(np.int32)
        )
        self._held_bytes += 4 * run.size
        if self._held_bytes > self._space.memory_bytes:
            self._spill()

    def take(self, list_id: int, front: bool = True) -> np.ndarray:
        run = self._lists[list_id].popleft() if front else self._lists[list_id].pop()
        if isinstance(run, np.ndarray):
            self._held_bytes -= run.nbytes
            return run
        with self._files.open_input_file(run.path) as file:
            return np.frombuffer(
                file.read_at(4 * math.prod(run.shape), run.offset), np.int32
            ).reshape(run.shape)

    def close(self) -> None:
        if self._files:
            self._files.delete_dir(self._folder)

    def _spill(self) -> None:
        """Write all in-memory runs to one new spill file, concatenating adjacent runs within each list."""
        if not self._files:
            self._files, base_dir = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", self._space.folder)
            )
            self._folder = f"{base_dir}/queue-{uuid.uuid4().hex}"
            self._files.create_dir(self._folder)
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(path) as file:
            for list_id, runs in self._lists.items():
                self._lists[list_id] = deque()
                for in_memory, adjacent_runs in groupby(
                    runs, lambda run: isinstance(run, np.ndarray)
                ):
                    if in_memory:
                        merged_run = np.concatenate(list(adjacent_runs))
                        self._lists[list_id].append(
                            _SpilledRun(path, file.tell(), merged_run.shape)
                        )
                        file.write(merged_run.tobytes())
                    else:
                        self._lists[list_id].extend(adjacent_runs)
        self._held_bytes = 0


class SpillingQueue:
    """A monotone min-priority queue of tuples, keyed by the first column, with ties in insertion order.

    A pushed key must not be smaller than any key already consumed. This allows a bucket queue instead of a heap, using
    only sequential I/O. ``capacity`` gives the maximum number of tuples per key. Each hot key gets a dedicated bucket
    that is read in batches, while rare keys share buckets small enough to sort.
    """

    def __init__(self, capacity: np.ndarray, spill_space: SpillSpace) -> None:
        shared_bucket_size = min(
            4 * math.isqrt(int(capacity.sum())) + 1, _POP_ROWS // 2
        )
        is_hot_key = capacity > shared_bucket_size
        is_bucket_start = (
            mark_run_starts(np.cumsum(capacity) // shared_bucket_size)
            | is_hot_key
            | np.roll(is_hot_key, 1)
        )
        self._bucket_of = np.cumsum(is_bucket_start, dtype=np.int32) - 1
        self._buckets = RunLists(spill_space)
        self._current = 0
        self._unsorted: list[np.ndarray] = []
        self._unsorted_rows = 0

    def push(self, tuples: np.ndarray) -> None:
        in_current_bucket = self._bucket_of[tuples[:, 0]] == self._current
        if in_current_bucket.any():
            self._buckets.add(self._current, tuples[in_current_bucket])
            tuples = tuples[~in_current_bucket]
        self._unsorted.append(tuples)
        self._unsorted_rows += len(tuples)
        if self._unsorted_rows > _POP_ROWS:
            self._distribute()

    def pop(self) -> np.ndarray | None:
        """Remove and return the next batch of tuples in key order, or None if the queue is empty."""
        while not self._buckets.has_runs(self._current):
            self._distribute()
            self._current += 1
            if self._current > self._bucket_of[-1]:
                return None
        runs, n_rows = [], 0
        while n_rows <= _POP_ROWS and self._buckets.has_runs(self._current):
            runs.append(self._buckets.take(self._current))
            n_rows += len(runs[-1])
        tuples = np.concatenate(runs)
        return tuples.take(np.argsort(tuples[:, 0], kind="stable"), axis=0)

    def put_back(self, tuples: np.ndarray) -> None:
        """Requeue the unconsumed tail of the last popped batch at the front of the queue."""
        if len(tuples):
            self._buckets.add(self._current, tuples, front=True)

    def close(self) -> None:
        self._buckets.close()

    def _distribute(self) -> None:
        if self._unsorted_rows:
            tuples = np.concatenate(self._unsorted)
            tuples = tuples.take(stable_argsort(self._bucket_of[tuples[:, 0]]), axis=0)
            bucket_ids = self._bucket_of[tuples[:, 0]]
            starts = np.flatnonzero(mark_run_starts(bucket_ids)).tolist()
            for bucket_id, start, end in zip(
                bucket_ids[starts].tolist(), starts, [*starts[1:], len(tuples)]
            ):
                self._buckets.add(bucket_id, tuples[start:end])
        self._unsorted, self._unsorted_rows = [], 0
