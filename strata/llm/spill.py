"""Arrays and a priority queue backed by a task's local disk, like Spark's spill files.

The backing files are anonymous temporary files. They are deleted when the task ends and recreated on retry.
"""

import math
import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from strata.llm import arrays

# Maximum number of elements per array held in memory at a time.
BLOCK = 1 << 17


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def zeros(shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped to a spill file if it exceeds one block."""
    if np.prod(shape) <= BLOCK:
        return np.zeros(shape, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


def blocks(length: int) -> Iterator[slice]:
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


class SpillBuffer:
    """An append-only, disk-backed array whose length is not known in advance."""

    def __init__(self, dtype: type | str):
        self._dtype = dtype
        self._file = _create_spill_file()
        self.length = 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.asarray(values, self._dtype).tobytes())
        self.length += len(values)

    def finish(self) -> np.ndarray:
        with self._file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self._dtype, "r"))
                if self.length
                else np.zeros(0, self._dtype)
            )


class MonotoneQueue:
    """A monotone priority queue of integer rows with FIFO tie-breaking. Pushed rows must not precede popped ones.

    A row's first field is its priority. Rows below a moving priority threshold (the horizon) are held in memory.
    Their number is on the order of the square root of `capacity`, the total number of rows ever pushed. All other
    rows are spilled to sorted runs on disk, which are written once and read once sequentially.
    """

    def __init__(self, capacity: int, num_priorities: int, fields: int, dtype: type):
        self._priorities = num_priorities
        self._head_rows = 32 * math.isqrt(capacity) + 8
        # A row's label is its run's base plus its priority, so one binary search covers all runs.
        self._rows = zeros((capacity, fields), dtype)
        self._labels = zeros(capacity, np.int64)
        self._stored = 0
        self._runs = np.zeros((3, 0), np.int64)
        self._next_base = 0
        self._head = np.zeros((0, fields), dtype)
        self._unsorted = []
        self._horizon = 0
        self._stride = 1

    def add_run(self, rows: np.ndarray) -> None:
        """Sort `rows` and store them as a run. None may be below the horizon, which is 0 until the first `peek`."""
        if len(rows):
            rows, end = rows.take(
                np.argsort(rows[:, 0], kind="stable"), axis=0
            ), self._stored + len(rows)
            self._rows[self._stored : end] = rows
            self._labels[self._stored : end] = rows[:, 0] + np.int64(self._next_base)
            self._runs = np.append(
                self._runs, [[self._next_base], [self._stored], [end]], axis=1
            )
            self._stored, self._next_base = end, self._next_base + self._priorities

    def push(self, rows: np.ndarray) -> None:
        """Enqueue `rows`, which must already be sorted by priority."""
        split_index = rows[:, 0].searchsorted(self._horizon)
        self._unsorted.append(rows[split_index:])
        if split_index:
            merged = np.concatenate([self._head, rows[:split_index]])
            self._head = merged.take(merged[:, 0].argsort(kind="stable"), axis=0)

    def peek(self) -> np.ndarray:
        """Return the next batch of rows in priority order. The batch is empty only if the queue is empty."""
        if not len(self._head):
            self.add_run(np.concatenate([self._head, *self._unsorted]))
            self._unsorted = []
            self._runs = self._runs[:, self._runs[1] < self._runs[2]]
            if self._runs.size:
                self._advance()
        return self._head

    def pop(self, count: int) -> None:
        self._head = self._head[count:]

    def _advance(self) -> None:
        """Advance the horizon as far as memory allows, and merge the rows below it into the head."""
        (bases, starts, _), labels = self._runs, self._labels[: self._stored]
        min_priority = int((labels[starts] - bases).min())
        while True:
            self._horizon = min(min_priority + self._stride, self._priorities)
            counts = labels.searchsorted(bases + self._horizon) - starts
            if counts.sum() <= self._head_rows or self._stride == 1:
                break
            self._stride //= 2
        if counts.sum() > self._head_rows:
            # A single priority overflows the head. Load its oldest rows first and don't advance the horizon past it.
            counts, self._horizon = (
                np.diff(np.minimum(arrays.lengths_to_offsets(counts), self._head_rows)),
                min_priority,
            )
        else:
            self._stride = min(2 * self._stride, self._priorities)
        rows = self._rows.take(arrays.concat_ranges(starts, counts), axis=0)
        self._head = rows.take(rows[:, 0].argsort(kind="stable"), axis=0)
        starts += counts
