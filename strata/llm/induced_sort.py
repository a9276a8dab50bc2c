"""Build suffix and LCP arrays by external-memory induced sorting (Bingmann, Fischer and Osipov, ALENEX 2013).

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix is an S-type suffix that follows an L-type one; `valleys` holds their positions. Given the sorted
LMS suffixes, an ascending sweep sorts all L-type suffixes and a descending sweep sorts all S-type suffixes. Each
suffix popped from a priority queue pushes the suffixes starting in the preceding run of equal symbols, each with
the length of its longest common prefix (LCP) with its neighbour. LMS suffixes are sorted by recursing on a
reduced text of at most half the length, with one symbol per LMS substring (from one LMS position to the next).

The queues and all text-length arrays are stored on disk (`spill`) and processed in blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from strata.llm import arrays, spill

# Suffix positions and the LCP of each suffix with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]

# Queue row layout: a suffix's priority, position and LCP, and the priority of the suffix it will induce.
_PRIORITY, _POSITION, _LCP, _SUCCESSOR = range(4)
# `_ROWS` is the maximum number of rows popped in one batch.
_ROWS, _NEIGHBOURS = 1 << 20, np.array([[0], [1]])


class _LcpTracker:
    """Computes the LCP between consecutive suffixes that push to the same bucket.

    This is the minimum LCP popped from the queue between the two (Fischer, WADS 2011).
    """

    def __init__(self, num_buckets: int, dtype: type):
        self._pushed_at = spill.zeros(num_buckets, dtype)
        self._clock = 1
        # Monotonic stack of the LCPs that are smaller than all later ones, with their pop times.
        self._minima = np.zeros(0, dtype)
        self._times = np.zeros(0, np.int64)
        self._infinity = np.array([np.iinfo(dtype).max - 1], dtype)

    def advance(
        self, lcps: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Record the `lcps` of popped suffixes and return the minimum LCP for each push.

        Rows `sources` push to `buckets`. Pushes must be sorted by bucket, then by pop time.
        """
        boundaries = np.ones(len(buckets) + 1, bool)
        boundaries[1:-1] = buckets[1:] != buckets[:-1]
        boundaries = boundaries.nonzero()[0]
        starts = boundaries[:-1]
        unique_buckets = buckets.take(boundaries[:-1])

        min_lcps = np.empty(len(sources), lcps.dtype)
        min_lcps[1:] = np.minimum.reduceat(
            np.concatenate([lcps, self._infinity]), sources + 1
        )[:-1]
        prev_times = self._pushed_at.take(unique_buckets)
        prev_minima = np.concatenate([self._minima, self._infinity]).take(
            self._times.searchsorted(prev_times, "right")
        )
        min_lcps[starts] = np.minimum(
            prev_minima, np.minimum.accumulate(lcps).take(sources.take(starts))
        )
        self._pushed_at[unique_buckets] = sources.take(boundaries[1:] - 1) + self._clock

        tail_minima = np.minimum.accumulate(
            np.concatenate([self._infinity, lcps[::-1]])
        )[::-1]
        minima_idx = (lcps < tail_minima[1:]).nonzero()[0]
        num_retained = self._minima.searchsorted(tail_minima[0])
        self._minima = np.concatenate(
            [self._minima[:num_retained], lcps.take(minima_idx)]
        )
        self._times = np.concatenate(
            [self._times[:num_retained], minima_idx + self._clock]
        )
        self._clock += len(lcps)
        return min_lcps


class _RecursionLevel:
    """The text and sorting state for one recursion level."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        self.text, self.alphabet = text, alphabet_size
        self.index = (
            np.int32
            if 2 * (len(text) + alphabet_size) < np.iinfo(np.int32).max
            else np.int64
        )
        self._runs = self._measure_runs()
        self._bounds, self.valleys = self._lay_out_buckets(), self._find_valleys()

    def _measure_runs(self) -> np.ndarray:
        """Return the remaining run length at each position, or the negated total length at a run's last position."""
        text = self.text
        runs = spill.zeros(len(self.text), self.index)
        runs[-1] = 1
        for block in reversed(list(spill.blocks(len(text) - 1))):
            positions = np.arange(block.start, block.stop)
            ends = np.where(
                text[block] != text[1:][block],
                positions + 1,
                block.stop + runs[block.stop],
            )
            runs[block] = np.minimum.accumulate(ends[::-1])[::-1] - positions
        ends = [-1]
        for block in spill.blocks(len(text)):
            ends = np.append(ends[-1], np.flatnonzero(runs[block] == 1) + block.start)
            runs[ends[1:]] = -np.diff(ends)
        return runs

    def _repeats(self, positions: np.ndarray) -> np.ndarray:
        return np.maximum(self._runs.take(positions), 1)

    def _lay_out_buckets(self) -> np.ndarray:
        """Return each symbol's first priority, reserving one per run length of an induced suffix and one for seeds."""
        bounds = spill.zeros(self.alphabet + 1, self.index)
        total = 0
        for block in spill.blocks(len(self.text)):
            long_runs = np.flatnonzero(self._runs[block] < -1) + block.start
            np.maximum.at(bounds[1:], self.text[long_runs], -self._runs[long_runs])
        for block in spill.blocks(self.alphabet):
            bounds[1:][block] = total + np.cumsum(np.maximum(bounds[1:][block], 1) + 1)
            total = bounds[block.stop]
        return bounds

    def _find_valleys(self) -> np.ndarray:
        text = self.text
        lms = spill.SpillBuffer(self.index)
        for block in spill.blocks(len(text) - 1):
            candidates = np.flatnonzero(text[block] > text[1:][block]) + block.start + 1
            lms.append(
                candidates[
                    text.take(candidates + self._repeats(candidates), mode="clip")
                    >= text[candidates]
                ]
            )
        return lms.finish()

    def _bound(
        self, positions: np.ndarray, upwards: bool, end: bool = False
    ) -> np.ndarray:
        """Return the start (or `end`) of the priority range of each symbol at `positions` for the sweep direction."""
        bounds = self._bounds[int(upwards == end) :].take(self.text.take(positions))
        return bounds if upwards else self._bounds[-1] - bounds

    def _tuples(
        self,
        priorities: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        upwards: bool,
    ) -> np.ndarray:
        """Build queue rows. The run before a suffix is induced if and only if its symbol comes later in this sweep."""
        rows = np.empty((len(positions), 4), self.index)
        rows[:, _PRIORITY], rows[:, _POSITION], rows[:, _LCP] = (
            priorities,
            positions,
            lcps,
        )
        prev_bounds = self._bound(positions - 1, upwards)
        rows[:, _SUCCESSOR] = np.where(
            (prev_bounds > priorities) & (positions > 0), prev_bounds, self._bounds[-1]
        )
        return rows

    def _final_lcps(self, rows: np.ndarray, prev_row: np.ndarray) -> np.ndarray:
        """Return the LCPs of `rows`, corrected at priority boundaries.

        At a boundary, the LCP is the length of the shorter leading run if the first symbols match, otherwise 0.
        """
        combined = np.concatenate([prev_row, rows])
        lcps = rows[:, _LCP].copy()
        boundaries = (combined[1:, _PRIORITY] != combined[:-1, _PRIORITY]).nonzero()[0]
        pairs = combined[:, _POSITION][boundaries + _NEIGHBOURS]
        symbols = self.text.take(pairs)
        run_lengths = self._repeats(pairs)
        lcps[boundaries] = np.minimum(run_lengths[0], run_lengths[1]) * (
            symbols[0] == symbols[1]
        )
        return lcps

    def _pushes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source row index and priority of each suffix induced by `rows`, sorted by priority, then row."""
        sources = (rows[:, _SUCCESSOR] < self._bounds[-1]).nonzero()[0]
        source_rows = rows.take(sources, axis=0)
        keys = source_rows[:, _SUCCESSOR] * np.int64(_ROWS) + sources
        runs = self._runs.take(source_rows[:, _POSITION] - 1)
        if len(long_runs := (runs < -1).nonzero()[0]):
            counts = -1 - runs.take(long_runs)
            keys = np.concatenate(
                [
                    keys,
                    keys.take(long_runs).repeat(counts)
                    + arrays.concat_ranges(1, counts) * _ROWS,
                ]
            )
        keys.sort()
        return keys & _ROWS - 1, keys // _ROWS

    def _sweep(
        self, seeds: Iterable[Suffixes], size: int, upwards: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the queue rows and LCPs of the seeds and all suffixes they induce, in sweep order."""
        num_priorities = int(self._bounds[-1])
        queue = spill.MonotoneQueue(size, num_priorities, 4, self.index)
        for positions, lcps in seeds:
            queue.add_run(
                self._tuples(
                    self._bound(positions, upwards, end=True) - 1,
                    positions,
                    lcps,
                    upwards,
                )
            )

        tracker = _LcpTracker(num_priorities, self.index)
        prev_row = np.full((1, 4), -1, self.index)
        batch_size = 1024
        while len(rows := queue.peek()[:batch_size]):
            # End the batch before the first row that sorts after a suffix induced by an earlier row.
            cutoffs = (
                rows[1:, _PRIORITY] > np.minimum.accumulate(rows[:-1, _SUCCESSOR])
            ).nonzero()[0]
            rows = rows[: cutoffs[0] + 1] if len(cutoffs) else rows
            batch_size = min(batch_size // 2 + 2 * len(rows) + 64, _ROWS)
            queue.pop(len(rows))
            lcps = self._final_lcps(rows, prev_row)
            prev_row = rows[-1:]

            sources, targets = self._pushes(rows)
            source_rows = rows.take(sources, axis=0)
            steps = targets - source_rows[:, _SUCCESSOR] + 1
            induced_lcps = tracker.advance(lcps, sources, targets) + steps
            queue.push(
                self._tuples(
                    targets, source_rows[:, _POSITION] - steps, induced_lcps, upwards
                )
            )
            yield rows, lcps

    def induce(self, lms_suffixes: Iterable[Suffixes], size: int) -> Suffixes:
        """Induce-sort the sentinel suffix and all suffixes in the LMS substrings ending at `lms_suffixes`.

        The result is only partially sorted unless `lms_suffixes` is sorted. `size` is an upper bound on the
        number of suffixes, including the LMS suffixes.
        """
        positions, lcps, num_l_type = (
            spill.zeros(size, self.index),
            spill.zeros(size + 1, self.index),
            0,
        )
        for rows, batch_lcps in self._sweep(lms_suffixes, size, upwards=True):
            induced = (
                rows[:, _PRIORITY]
                < self._bound(rows[:, _POSITION], upwards=True, end=True) - 1
            ).nonzero()[0]
            dest = slice(num_l_type, num_l_type := num_l_type + len(induced))
            positions[dest], lcps[dest] = rows[:, _POSITION].take(
                induced
            ), batch_lcps.take(induced)

        # In reverse order, each LCP belongs to the other suffix of its pair. Reusing the arrays is safe because
        # the queue consumes all seeds before any is overwritten.
        seeds = (
            (positions[:num_l_type][::-1][block], lcps[num_l_type:0:-1][block])
            for block in spill.blocks(num_l_type)
        )
        num_written = 0
        for rows, batch_lcps in self._sweep(seeds, size, upwards=False):
            dest = slice(num_written, num_written := num_written + len(rows))
            positions[::-1][dest], lcps[::-1][dest] = rows[:, _POSITION], batch_lcps
        positions, lcps = (
            positions[size - num_written - 1 :],
            lcps[size - num_written - 1 : size],
        )
        positions[0], lcps[:2] = len(self.text) - 1, 0
        return positions, lcps

    def _find_twins(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Deduplicate LMS substrings within each block.

        Return the index of each substring's first occurrence, and those occurrences' end positions and total length.
        """
        lms = self.valleys
        ends = spill.SpillBuffer(self.index)
        total = 1
        canonical_idx = spill.zeros(len(lms) - 1, self.index)
        for block in spill.blocks(len(canonical_idx)):
            for batch in arrays.slice_by_weight(
                lms[1:][block] - lms[block], 4 * spill.BLOCK
            ):
                lms_idx = np.arange(block.start, block.stop)[batch]
                starts = lms[lms_idx]
                lengths = lms[lms_idx + 1] - lms[lms_idx] + 1
                symbols = self.text.take(arrays.concat_ranges(starts, lengths))
                offsets = arrays.lengths_to_offsets(lengths)[:-1]
                hashes = arrays.mix64(
                    (arrays.concat_ranges(1, lengths) << 32 | symbols).view(np.uint64)
                )
                group_ids = pd.factorize(np.add.reduceat(hashes, offsets))[0]
                first_idx = arrays.runs(np.maximum.accumulate(group_ids))[0][group_ids]
                is_equal = symbols == symbols.take(
                    arrays.concat_ranges(offsets[first_idx], lengths)
                )
                is_equal = np.logical_and.reduceat(is_equal, offsets) & (
                    lengths[first_idx] == lengths
                )
                first_idx = np.where(is_equal, lms_idx[first_idx], lms_idx)
                canonical_idx[lms_idx], total = first_idx, total + int(
                    lengths[first_idx == lms_idx].sum()
                )
                ends.append(lms[lms_idx[first_idx == lms_idx] + 1])
        return canonical_idx, ends.finish(), total

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        lms, (canonical_idx, ends, size) = self.valleys, self._find_twins()
        positions, lcps = self.induce(
            ((ends[block], 1) for block in spill.blocks(len(ends))), size
        )
        names = spill.zeros(len(lms), self.index)
        num_distinct = 0
        carry_lcp = 0
        prev_length = 0
        for block in spill.blocks(len(positions)):
            offsets = np.flatnonzero(
                self.text[positions[block] - 1] > self.text[positions[block]]
            )
            lms_idx = lms.searchsorted(positions[block][offsets])
            is_lms = lms[lms_idx] == positions[block][offsets]
            offsets = offsets[is_lms]
            lms_idx = lms_idx[is_lms]
            # Take the minimum LCP since the previous LMS suffix. The trailing minimum carries over to the next block.
            padded = np.concatenate([[carry_lcp], lcps[block], [len(self.text)]])
            min_lcps = np.minimum.reduceat(padded, np.append(0, offsets + 2))
            lengths = np.append(
                prev_length, lms.take(lms_idx + 1, mode="clip") - lms[lms_idx] + 1
            )
            is_new = (lengths[1:] != lengths[:-1]) | (min_lcps[:-1] < lengths[1:])
            names[lms_idx] = num_distinct - 1 + np.cumsum(is_new)
            num_distinct = num_distinct + int(is_new.sum())
            carry_lcp = min_lcps[-1]
            prev_length = lengths[-1]
        for block in spill.blocks(len(canonical_idx)):
            names[block] = names[canonical_idx[block]]
        return names, num_distinct

    def _match_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct symbol comparison."""
        lengths, active_pairs, width = (
            np.zeros(len(left), self.index),
            np.arange(len(left)),
            2,
        )
        while len(active_pairs):
            steps = lengths[active_pairs] + np.arange(width)[:, None]
            left_text, right_text = (
                self.text.take(side[active_pairs] + steps, mode="clip")
                for side in (left, right)
            )
            is_equal = np.logical_and.accumulate(left_text == right_text)
            lengths[active_pairs] += is_equal.sum(axis=0)
            active_pairs = active_pairs[is_equal[-1]]
            width = min(2 * width, 2 * spill.BLOCK // (len(active_pairs) + 1) + 1)
        return lengths

    def sorted_valleys(
        self, reduced_sa: np.ndarray, reduced_lcps: np.ndarray
    ) -> Iterator[Suffixes]:
        """Map the reduced text's suffix and LCP arrays to sorted LMS positions and their LCPs in this text."""
        yield self.valleys[reduced_sa[:1]], 0
        for block in spill.blocks(len(reduced_sa) - 1):
            previous = reduced_sa[block]
            current = reduced_sa[1:][block]
            num_shared = reduced_lcps[1:][block]
            positions = self.valleys[current]
            scan_pos = self.valleys[current + num_shared]
            yield positions, scan_pos - positions + self._match_lengths(
                scan_pos, self.valleys[previous + num_shared]
            )


def sort_suffixes(text: np.ndarray, alphabet_size: int) -> Suffixes:
    """Return the suffix and LCP arrays of `text`, which must use symbols below `alphabet_size` and end in a unique 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int32)
    level = _RecursionLevel(text, alphabet_size)
    names, num_distinct = level.name_stretches()
    if num_distinct < len(names):
        reduced_sa, reduced_lcps = sort_suffixes(names, num_distinct)
    else:
        reduced_sa = spill.zeros(len(names), level.index)
        reduced_lcps = spill.zeros(len(names), level.index)
        for block in spill.blocks(len(names)):
            reduced_sa[names[block]] = np.arange(block.start, block.stop)
    return level.induce(level.sorted_valleys(reduced_sa, reduced_lcps), len(text))
