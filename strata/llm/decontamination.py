"""Detect benchmark contamination in documents using q-gram filtering (Rasmussen, Stoye and Myers, 2006).

If a passage of n characters occurs with at most k edits, at least n + 1 - q(k + 1) of its q-grams match exactly,
on k + 1 adjacent diagonals of the alignment matrix. Shared q-grams are counted in overlapping diagonal bands,
and only bands that reach this threshold are aligned. There are no false negatives within the edit budget.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.frames import Batches, map_batches, text_or_empty, exclude_ids
from strata.session import materialize

# Number of benchmark passages per block. Each block requires one scan of the documents.
PASSAGES_PER_BLOCK = 50_000

_SPACE = ord(" ")
_FILTER_BITS = 22
_HITS_AT_ONCE = 2_000_000
_ALIGNMENTS_AT_ONCE = 8_192
_MATCHES = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching of benchmark passages.

    Each item is split into passages of `passage_chars` characters, starting every `stride` characters. A shorter
    item becomes a single passage. Items shorter than `min_chars` are skipped because they could match by chance.
    A match may have up to `error_rate` edits per character.
    """

    passage_chars: int = 64
    stride: int = 16
    min_chars: int = 40
    error_rate: float = 0.08
    q: int = 9

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not (
            1 <= self.q <= 16
            and len(lengths)
            and (self.shared_grams(lengths) > 0).all()
        ):
            raise ValueError(
                "q must be 1 to 16, and small enough for a passage to keep a q-gram despite its edits"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams required by the q-gram lemma."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


@cache
def _build_char_fold_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    folded = np.full(len(characters), " ")
    is_alnum = np.char.isalnum(characters)
    folded[is_alnum] = [
        character.lower()[0] for character in characters[is_alnum].tolist()
    ]
    return folded.view(np.uint32)


def normalize(texts: list[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points, collapsing each run of non-alphanumeric characters to one space.

    Pads with `gap` zeros before each text and after the last. The second array holds each code point's offset
    before runs were collapsed.
    """
    padded = (" " * gap).join(["", *texts, ""])
    code_points = _build_char_fold_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    gap_offsets = arrays.lengths_to_offsets(
        np.array([len(text) + gap for text in texts], np.int64)
    )
    code_points[gap_offsets[:, None] + np.arange(gap)] = 0
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] > _SPACE
    raw_offsets = np.flatnonzero(keep_mask)
    return code_points.take(raw_offsets), raw_offsets


def _split_passages(tolerance: MatchConfig, batches: Batches) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        rows, passages = [], []
        for row, item in enumerate(chunk["text"].to_pylist()):
            text = normalize([item])[0].tobytes().decode("utf-32-le").strip("\0 ")
            last_start = max(0, len(text) - tolerance.passage_chars)
            starts = (
                [*range(0, last_start, tolerance.stride), last_start]
                if len(text) >= tolerance.min_chars
                else []
            )
            rows += [row] * len(starts)
            passages += [
                text[start : start + tolerance.passage_chars] for start in starts
            ]
        item_ids = chunk["item_id"].take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            {"item_id": item_ids, "passage": pa.array(passages, pa.string())}
        )


def _hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only add candidate hits."""
    words = arrays.sliding_uint64(
        np.append(code_points.astype(np.uint8), np.zeros(8, np.uint8))
    )
    hashes = (words[:-8] & arrays.BYTE_MASKS[min(q, 8)]) * arrays.GOLDEN
    if q > 8:
        hashes ^= words[8:] << np.uint64(8 * (16 - q))
    return hashes


class _PassageIndex:
    """Inverted q-gram index for searching texts for a block of passages."""

    def __init__(self, passages: list[str], tolerance: MatchConfig):
        self._q = tolerance.q
        self._width = tolerance.passage_chars
        self.lengths = np.array([len(passage) for passage in passages], np.int64)
        self._budgets, self._needed = tolerance.edits(
            self.lengths
        ), tolerance.shared_grams(self.lengths)
        self._points = (
            np.array(passages, f"U{self._width}")
            .view(np.uint32)
            .reshape(-1, self._width)
        )

        # A band spans two bins of diagonals, so it covers any alignment that starts in its first bin.
        self._slack = int(self._budgets.max())
        self._bin_bits = self._slack.bit_length()
        self._diagonals = (2 << self._bin_bits) + 2 * self._slack
        self.gap = self._width + self._diagonals

        counts = self.lengths - self._q + 1
        flat_indices = arrays.concat_ranges(
            np.arange(len(passages)) * self._width, counts
        )
        hashes = _hash_qgrams(self._points.ravel(), self._q)[flat_indices]
        order = np.argsort(hashes)
        passage, offset = np.divmod(flat_indices[order], self._width)
        # Adding a text position to a posting gives the passage index in the high bits and the diagonal in the low bits.
        self._postings = (passage << 40) - offset
        self._first, self._count = arrays.runs(hashes[order])
        self._grams = hashes[order][self._first]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self._slots(self._grams)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _hits(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield packed (passage, diagonal) q-gram hits in bounded batches that overlap by more than one band."""
        hashes = _hash_qgrams(code_points, self._q)
        pos = np.flatnonzero(self._filter.take(self._slots(hashes)))
        gram_idx = arrays.lookup_indices(self._grams, hashes[pos])
        is_hit = (gram_idx >= 0) & (code_points[pos] != 0)
        pos = pos[is_hit]
        starts = self._first[gram_idx[is_hit]]
        counts = self._count[gram_idx[is_hit]]
        for batch in arrays.slice_by_weight(counts, _HITS_AT_ONCE):
            rows = slice(
                batch.start, np.searchsorted(pos, pos[batch.stop - 1] + self.gap)
            )
            yield self._postings[
                arrays.concat_ranges(starts[rows], counts[rows])
            ] + np.repeat(pos[rows], counts[rows])

    def _bands(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and first diagonal of each band that meets the q-gram threshold."""
        bins = np.sort(hits >> self._bin_bits)
        starts, counts = arrays.runs(bins)
        bins = bins[starts]
        counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
        passage, diagonal = np.divmod(bins << self._bin_bits, 1 << 40)
        meets_threshold = counts >= self._needed[passage]
        return passage[meets_threshold], diagonal[meets_threshold]

    def _align(
        self, code_points: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return (passage, edit distance, end offset) for matches within the edit budget."""
        band_starts = diagonal - self._slack
        lengths = self.lengths[passage]
        text = code_points.take(band_starts + np.arange(self.gap)[:, None], mode="clip")
        gap_costs = np.arange(self._diagonals, dtype=np.int16)[:, None]
        costs = np.zeros((self._diagonals, len(passage)), np.int16)
        for row, characters in enumerate(self._points[passage].T):
            next_costs = costs + (text[row : row + self._diagonals] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < lengths,
                np.minimum.accumulate(next_costs - gap_costs) + gap_costs,
                costs,
            )
        alignments = np.stack(
            [passage, costs.min(axis=0), band_starts + lengths + costs.argmin(axis=0)]
        )
        return alignments[:, alignments[1] <= self._budgets[passage]]

    def search(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        for hits in self._hits(code_points):
            passage, diagonal = self._bands(hits)
            for start in range(0, len(passage), _ALIGNMENTS_AT_ONCE):
                bands = slice(start, start + _ALIGNMENTS_AT_ONCE)
                yield self._align(code_points, passage[bands], diagonal[bands])


def _search_passages(
    block: Broadcast, tolerance: MatchConfig, batches: Batches
) -> Batches:
    if not block.value.num_rows:
        return
    index = _PassageIndex(block.value["passage"].to_pylist(), tolerance)
    item_ids = block.value["item_id"].combine_chunks()
    for chunk in arrays.rechunk_batches(batches, arrays.CHUNK_BYTES // 2):
        texts = chunk["text"].to_pylist()
        code_points, offsets = normalize(texts, index.gap)
        sizes = np.array([len(text) for text in texts], np.int64)
        doc_starts = arrays.lengths_to_offsets(sizes + index.gap) + index.gap
        for passage, edits, end in index.search(code_points):
            start = end - index.lengths[passage]
            row = np.searchsorted(doc_starts, offsets[(start + end) // 2], "right") - 1
            span = (
                np.clip(pos - doc_starts[row], 0, sizes[row])
                for pos in (offsets[start], offsets[end - 1] + 1)
            )
            columns = [
                chunk["doc_id"].take(row),
                item_ids.take(passage),
                edits.astype(np.int32),
                *span,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "item_id", "edits", "start", "end"]
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that share a passage.

    `edits` is the edit distance of the closest passage. `start` and `end` are zero-based character offsets
    spanning all matched passages, accurate to within their edit distances. Case, punctuation and whitespace are
    ignored. A passage shared by several items is attributed to the smallest id. Documents are never shuffled.

    Null text is treated as empty. Rows with the same `doc_id`, including null, are searched separately and
    aggregated together. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    text_col = text_or_empty().alias("text")
    items = benchmark.select(F.col("item_id").cast("bigint"), text_col)
    item_passages = map_batches(
        items, partial(_split_passages, tolerance), "item_id bigint, passage string"
    )
    passages = materialize(
        item_passages.groupBy("passage").agg(F.min("item_id").alias("item_id")),
        "passages",
    )
    num_blocks = passages.count() // passages_per_block + 1

    def search_block(block_id: int) -> DataFrame:
        block = sc.broadcast(
            passages.filter(
                F.pmod(F.xxhash64("passage"), F.lit(num_blocks)) == block_id
            ).toArrow()
        )
        texts = docs.select(F.col("doc_id").cast("bigint"), text_col)
        return map_batches(texts, partial(_search_passages, block, tolerance), _MATCHES)

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks))).groupBy(
        "doc_id", "item_id"
    )
    return matches.agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched item count `n_items` and the closest match for each input row.

    The closest match consists of `item_id`, `edits`, `start` and `end` from `find_leaks`, which also documents
    null and duplicate handling. Ties are broken by the smallest `item_id`, and these columns are null for clean
    documents. If the benchmark is empty, all documents are clean.
    """
    leaks = find_leaks(docs, benchmark, tolerance).groupBy(
        F.col("doc_id").alias("leaking")
    )
    closest = leaks.agg(
        F.count("*").alias("items"),
        F.min(F.struct("edits", "item_id", "start", "end")).alias("leak"),
    )
    return (
        docs.select("doc_id")
        .join(closest, F.expr("doc_id <=> leaking"), "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "leak.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, preserving all columns."""
    return exclude_ids(docs, find_leaks(docs, benchmark, tolerance))
