"""Re-Pair grammar compression of a sequence of ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are replaced with new symbols until no frequent pair remains. Each round
replaces many pairs at once. When two overlap, the more frequent takes precedence, as in sequential Re-Pair.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from strata.llm import arrays

# A rule costs two symbols and a length, and each use saves one symbol.
MIN_USES = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence and its rules. Symbols below `terminals` are ids. Nonterminal `terminals + r`
    represents the pair `rules[r]`, which expands to `lengths[r]` ids."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the ids in `[start, end)`, using the stored lengths to skip rules outside the range."""
        sizes = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = arrays.lengths_to_offsets(sizes.take(self.sequence))
        end = offsets[-1] if end is None else min(end, offsets[-1])
        span = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        symbols = self.sequence[span]
        starts = offsets[span] - start

        ids = np.empty(max(0, end - start), np.uint32)
        while len(symbols) and len(ids):
            # Write each symbol at its first position in the range. Nonterminals are overwritten as they expand.
            ids[np.maximum(starts, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_idx) - self.terminals, axis=0
            ).T
            starts = starts.take(nonterminal_idx)
            right_starts = starts + sizes.take(left)
            in_range = np.concatenate([right_starts > 0, right_starts < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            starts = np.concatenate([starts, right_starts])[in_range]
        return ids


def _select_non_overlapping_pairs(
    overlaps_next: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that rank higher than the adjacent pairs they overlap.

    In a run of identical pairs, such as `a a a a`, only every other pair is eligible.
    """
    is_selected = np.ones(len(rank), bool)
    is_selected[1:] = ~(overlaps_next & (rank[:-1] > rank[1:]))
    is_selected[:-1] &= ~(overlaps_next & (rank[1:] > rank[:-1]))
    repeats = np.flatnonzero(overlaps_next & (rank[1:] == rank[:-1])) + 1
    _, lengths = arrays.runs(repeats - np.arange(len(repeats)))
    is_selected[repeats[arrays.concat_ranges(0, lengths) % 2 == 0]] = False
    return np.flatnonzero(is_selected)


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Compress `ids` into a grammar, stopping when no pair can be replaced at least `min_uses` times."""
    terminals = int(ids.max()) + 1 if len(ids) else 0
    end = len(ids)
    rules = [np.zeros((0, 2), np.int64)]
    sizes = np.ones(terminals, np.int64)
    # Keep symbols in place in a linked list, so a round's cost scales with the number of candidate pairs.
    symbols = ids.astype(np.int64)
    is_active = np.ones(end, bool)
    next_pos = np.arange(1, end + 1)
    prev_pos = np.arange(-1, end)

    # A pair's count never grows after the round that creates it, so infrequent pairs are not recounted.
    positions = np.arange(end - 1)
    while len(positions):
        keys = symbols.take(positions) * len(sizes) + symbols.take(
            next_pos.take(positions)
        )
        pair_ids, unique_keys = pd.factorize(keys, size_hint=len(positions) // 4)
        counts = np.bincount(pair_ids)
        frequent = np.flatnonzero((counts >= min_uses).take(pair_ids))
        positions = positions.take(frequent)
        pair_ids = pair_ids.take(frequent)
        # Break ties in pseudorandom order, which shortens a repeated passage by a third in each round.
        rank = counts << 32 | np.arange(len(counts), dtype=np.uint32) * np.uint32(
            arrays.GOLDEN >> 32
        )
        selected = _select_non_overlapping_pairs(
            next_pos.take(positions[:-1]) == positions[1:], rank.take(pair_ids)
        )
        meets_min_uses = (
            np.bincount(pair_ids.take(selected), minlength=len(counts)) >= min_uses
        )
        selected = selected[meets_min_uses.take(pair_ids.take(selected))]
        if not len(selected):
            break
        rules.append(
            np.stack(np.divmod(unique_keys[meets_min_uses], len(sizes)), axis=1)
        )
        replaced = positions.take(selected)
        symbols[replaced] = (len(sizes) - 1 + np.cumsum(meets_min_uses)).take(
            pair_ids.take(selected)
        )
        sizes = np.concatenate([sizes, sizes[rules[-1]].sum(axis=1)])

        removed = next_pos.take(replaced)
        next_pos[replaced] = successors = next_pos.take(removed)
        prev_pos[successors], is_active[removed] = replaced, False
        is_candidate = np.zeros(end + 1, bool)
        is_candidate[positions] = is_candidate[prev_pos.take(replaced)] = True
        is_candidate[prev_pos[end]] = False
        positions = np.flatnonzero(is_candidate[:end] & is_active)
    return Grammar(
        terminals,
        np.concatenate(rules),
        sizes[terminals:],
        symbols.take(np.flatnonzero(is_active)),
    )
