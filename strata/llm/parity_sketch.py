"""Word shingling, parity sketches, and exact similarity clustering for a bounded group of texts.

Each shingle flips one bit of its text's sketch. Shingles that two texts share flip the same bits, so the
Hamming distance of two sketches is at most the size of the symmetric difference of the sets.

Pairwise comparison uses dense sketches. As join keys, 64-bit segments with only one or two bits set would often
collide, so the join uses sparse segments: one bit per possible hash, identified by the XOR of the set bit indices.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm import arrays

# Number of low bits in a segment's tag that store its size band.
BAND_BITS = 8

# Sizes within a band differ by at most this factor.
_BAND_GROWTH = Fraction(3, 2)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and minimum Jaccard similarity (`threshold`) for two texts to be similar.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than `words` yields one shingle.
    A text with no words yields the empty set, which matches nothing. Shingles are compared by 64-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band. Similar sets are at most one band apart."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                int((upper_bounds[-1] + 1) * max(_BAND_GROWTH, 1 / self.ratio))
            )
        return np.array(upper_bounds)

    @cached_property
    def probes(self) -> np.ndarray:
        """The probe count per band: one more than the maximum symmetric difference from a larger similar set."""
        return np.array(
            [
                int(max_size * (1 - self.ratio) / self.ratio) + 1
                for max_size in self.band_tops.tolist()
            ]
        )

    @cached_property
    def widths(self) -> np.ndarray:
        """The segment count per sketch in each band. The surplus over `probes` allows skipping the most frequent."""
        return self.probes * 3 // 2 + 32

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the count per text."""
        data, offsets = arrays.to_byte_buffer(pc.ascii_lower(texts))
        starts, lengths, word_counts = arrays.find_words(
            ~arrays.is_white_space(data), offsets
        )
        # Zero-pad each text so that a short text still yields one full shingle.
        padded_offsets = arrays.lengths_to_offsets(word_counts + self.words)
        word_hashes = np.zeros(padded_offsets[-1] + self.words, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
            arrays.hash_spans(arrays.sliding_uint64(data), starts, lengths)
        )
        window_hashes = word_hashes[: padded_offsets[-1]]
        for step in range(1, self.words):
            window_hashes = (
                window_hashes ^ (window_hashes >> 29)
            ) * arrays.GOLDEN + word_hashes[step : padded_offsets[-1] + step]

        sizes = np.where(
            word_counts > 0, np.maximum(word_counts - self.words + 1, 1), 0
        )
        hashes = arrays.mix64(
            window_hashes[arrays.concat_ranges(padded_offsets[:-1], sizes)]
        )
        bounds = arrays.lengths_to_offsets(sizes)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            hashes[start:end].sort()
        distinct_indices, _ = arrays.runs(
            hashes, arrays.lengths_to_parent_indices(sizes)
        )
        return hashes[distinct_indices], np.diff(
            np.searchsorted(distinct_indices, bounds)
        )

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the join key, text index and tag of each sketch segment.

        A text is sketched in its own size band, and in the band below if that could contain a similar set.
        Two similar texts differ in fewer than `probes` segments in the band of the smaller one. Empty segments
        are treated as the most frequent, and are emitted only if a sketch has too few non-empty ones. The high
        bits of a tag store how many of the sketch's emitted segments can be skipped.
        """
        hashes, sizes = self.shingles(texts)
        size_bands = np.searchsorted(self.band_tops, sizes)
        min_bands = np.searchsorted(
            self.band_tops, -(-sizes * self.ratio.numerator // self.ratio.denominator)
        )
        sketch_counts = np.where(sizes > 0, size_bands - min_bands + 1, 0)
        text_indices = arrays.lengths_to_parent_indices(sketch_counts)
        bands = arrays.concat_ranges(min_bands, sketch_counts)
        widths = self.widths[bands]
        sketch_hashes = hashes[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(sizes)[text_indices], sizes[text_indices]
            )
        ]
        segments = _xor_into_segments(
            sketch_hashes, sketch_hashes, sizes[text_indices], widths
        )
        surplus = (
            np.diff(
                arrays.lengths_to_offsets(segments != 0)[
                    arrays.lengths_to_offsets(widths)
                ]
            )
            - self.probes[bands]
        )
        emitted_indices = np.flatnonzero(
            (segments != 0) | np.repeat(surplus < 0, widths)
        )
        keys = arrays.mix64(segments[emitted_indices]) + arrays.concat_ranges(
            bands << 32, widths
        )[emitted_indices].view(np.uint64)
        sketch_indices = arrays.lengths_to_parent_indices(widths)[emitted_indices]
        return (
            keys,
            text_indices[sketch_indices],
            (np.maximum(surplus, 0) << BAND_BITS | bands)[sketch_indices],
        )

    def link(self, texts: pa.Array, num_probe_texts: int | None = None) -> np.ndarray:
        """Label each text with its connected component in the similarity graph.

        If `num_probe_texts` is set, only pairs between that many leading texts and the remaining texts are tested.
        Texts that are already connected are not compared, so n near-duplicates take about n exact comparisons.
        """
        hashes, sizes = self.shingles(texts)
        codes = pd.factorize(hashes)[0]
        offsets = arrays.lengths_to_offsets(sizes)
        num_texts = len(texts)
        width = len(hashes) // num_texts // 16 + 1
        sketches = parity_sketches(hashes, sizes, np.full(num_texts, width)).reshape(
            num_texts, width
        )
        numerator = self.ratio.numerator
        denominator = self.ratio.denominator

        labels = np.arange(num_texts)
        in_probe = np.zeros(len(codes), np.int32)
        for i in range(num_texts - 1 if num_probe_texts is None else num_probe_texts):
            start = i + 1 if num_probe_texts is None else num_probe_texts
            size = sizes[i]
            size_mask = (
                (sizes[start:] * denominator >= size * numerator)
                & (size * denominator >= sizes[start:] * numerator)
                & (size > 0)
            )
            candidates = start + np.flatnonzero(
                size_mask & (labels[start:] != labels[i])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                distances * (denominator + numerator)
                <= (size + sizes[candidates]) * (denominator - numerator)
            ]
            if len(candidates):
                probe_codes = codes[offsets[i] : offsets[i + 1]]
                candidate_sizes = sizes[candidates]
                in_probe[probe_codes] = 1
                hits = in_probe[
                    codes[arrays.concat_ranges(offsets[candidates], candidate_sizes)]
                ]
                in_probe[probe_codes] = 0
                overlaps = np.add.reduceat(
                    hits,
                    arrays.lengths_to_offsets(candidate_sizes)[:-1],
                    dtype=np.int64,
                )
                should_merge = np.zeros(num_texts, bool)
                should_merge[
                    labels[
                        candidates[
                            overlaps * denominator
                            >= (size + candidate_sizes - overlaps) * numerator
                        ]
                    ]
                ] = True
                labels[should_merge[labels]] = labels[i]
        return labels


def _xor_into_segments(
    hashes: np.ndarray, bitmasks: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """XOR each of `bitmasks` into the segment that its hash selects in its set's sketch."""
    offsets = arrays.lengths_to_offsets(widths)
    segment_indices = (
        (hashes >> 32).view(np.int64) * np.repeat(widths, sizes) >> 32
    ) + np.repeat(offsets[:-1], sizes)
    sketches = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(sketches, segment_indices, bitmasks)
    return sketches


def parity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return concatenated dense sketches of `widths` 64-bit segments for concatenated sets of the given `sizes`."""
    return _xor_into_segments(
        hashes, np.uint64(1) << (hashes & np.uint64(63)), sizes, widths
    )
