"""Exact substring deduplication across documents using suffix arrays (Lee et al., ACL 2022).

A *window* is a substring of the minimum match length. Sharding ensures that identical windows are co-located:

1. A window's *anchor* is its minimum k-gram hash (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Its partition key,
   `home`, identifies the text block where that anchor first occurs. Windows with an unshared anchor are skipped.
2. Consecutive windows with the same home form a *region*, so a copied passage is shuffled as only a few rows.
   Regions are deduplicated, and homes with a single distinct region are skipped.
3. Each shard concatenates its regions on disk and builds a suffix array (`induced_sort`). In each interval where
   the LCP is at least the window length, the window is removed from all documents except the one with the lowest id.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import arrays, spill
from strata.llm.frames import (
    Batches,
    map_batches,
    estimate_num_partitions,
    select_texts_by_id,
    total_bytes,
)
from strata.llm.induced_sort import sort_suffixes
from strata.llm.shared_keys import Postings, aggregate_shared_postings, take
from strata.operators.skew import broadcast_if_small, lookup_join
from strata.session import materialize

MIN_BYTES = 50
# Target average shard size. A home larger than `MAX_HOME_BYTES` is redistributed across all shards.
SHARD_BYTES, MAX_HOME_BYTES = 2 << 20, 64 << 20

# Anchor length as a fraction of the window. Longer anchors are more numerous but give fewer false positives.
_SPARSE_ANCHORS, _DENSE_ANCHORS = 0.64, 0.92
# An anchor's tag packs the offset of its first window with, in the low bits, its window count minus one.
_COUNT_BITS = 8
_HOME_BITS = 9
_HASHED_AT_ONCE = 1 << 15
_HOME_TAG_BITS = _COUNT_BITS + _HOME_BITS
# Shard alphabet: 0 is the end sentinel, 1 is the region separator, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE, _DIGEST_BYTES = 1, 2, 16


def _window_minima(words: np.ndarray, min_bytes: int, gram_bytes: int) -> np.ndarray:
    """Return each window's anchor. Both the k-gram hashes and their sliding minimum are computed by doubling."""
    hashes, covered = words * arrays.GOLDEN, 8
    while step := min(covered, gram_bytes - covered):
        hashes = ((hashes ^ (hashes >> 29))[:-step] + hashes[step:]) * arrays.GOLDEN
        covered = covered + step
    covered, num_grams = 1, min_bytes - gram_bytes + 1
    while step := min(covered, num_grams - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _extract_anchors(
    min_bytes: int, share: float, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one posting per run of windows with the same anchor. `share` is the k-gram to window length ratio."""
    (data, offsets), gram_bytes = arrays.to_byte_buffer(texts), max(
        8, round(share * min_bytes)
    )
    words = arrays.sliding_uint64(np.append(data, np.zeros(min_bytes, np.uint8)))
    minima = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASHED_AT_ONCE):
        end = min(start + _HASHED_AT_ONCE, len(data))
        minima[start:end] = _window_minima(
            words[start : end + min_bytes - 8], min_bytes, gram_bytes
        )

    ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = minima[1:] != minima[:-1]
    boundaries[offsets] = boundaries[ends] = True
    boundaries = np.flatnonzero(boundaries)
    row = arrays.lengths_to_parent_indices(
        np.diff(np.searchsorted(boundaries, offsets))
    )
    # Split runs too long for a tag, which occur in periodic text. Drop windows that cross the end of a text.
    num_splits = np.where(
        boundaries[:-1] < ends[row], ((np.diff(boundaries) - 1) >> _COUNT_BITS) + 1, 0
    )
    run = arrays.lengths_to_parent_indices(num_splits)
    starts = boundaries[run] + (arrays.concat_ranges(0, num_splits) << _COUNT_BITS)
    row = row[run]
    counts = np.minimum(boundaries[run + 1] - starts, 1 << _COUNT_BITS)
    return minima[starts], row, (starts - offsets[row]) << _COUNT_BITS | counts - 1


def _merge_anchors(min_bytes: int, shared: Postings) -> pa.Table:
    """Merge shared anchors into regions with columns `doc_id`, `start`, `size` and `home`."""
    anchors = take(
        shared, np.argsort(pd.factorize(shared["doc_id"])[0] << 40 | shared["tag"])
    )
    start = anchors["tag"] >> _COUNT_BITS
    num_windows = anchors["tag"] % (1 << _COUNT_BITS) + 1
    home = arrays.mix64(anchors["leader"].view(np.uint64)).view(np.int64) + (
        anchors["leader_tag"] >> _HOME_TAG_BITS
    )
    # The windows of a region must be contiguous. Region size is also capped, to handle periodic text.
    run_starts, counts = arrays.runs(
        anchors["doc_id"], home, start - arrays.lengths_to_offsets(num_windows)[:-1]
    )
    run_starts, _ = arrays.runs(
        arrays.lengths_to_parent_indices(counts),
        (start - np.repeat(start[run_starts], counts)) >> _HOME_BITS + 1,
    )
    size = np.add.reduceat(num_windows, run_starts) + min_bytes - 1
    return pa.table(
        {
            "doc_id": anchors["doc_id"][run_starts],
            "start": start[run_starts],
            "size": size,
            "home": home[run_starts],
        }
    )


def _stored(regions: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2("text", 256)).substr(1, _DIGEST_BYTES).alias("digest")
    return materialize(
        regions.select("*", digest, F.length("text").alias("length")), "regions"
    )


def _find_candidate_regions(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `doc_id`, `start`, `home`, `text`, `digest` and `length` of each candidate region."""
    expected_postings = 5 * total_bytes(docs) // min_bytes
    schema = "doc_id bigint, start bigint, size bigint, home bigint"
    extract_anchors = partial(_extract_anchors, min_bytes, _SPARSE_ANCHORS)
    spans = materialize(
        aggregate_shared_postings(
            docs,
            extract_anchors,
            expected_postings,
            partial(_merge_anchors, min_bytes),
            schema,
        ),
        "places",
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, size, home)) AS own")
    )
    slice_expr = "place -> struct(place.start, place.home, substring(bytes, int(place.start) + 1, int(place.size)) AS text)"
    texts = docs.selectExpr("doc_id", "binary(text) AS bytes")
    return _stored(
        texts.join(spans_by_doc, "doc_id").selectExpr(
            "doc_id", f"inline(transform(own, {slice_expr}))"
        )
    )


def _find_first_occurrences(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `first` document per distinct region, and the `size` of each `home` with multiple distinct regions."""
    first_occurrences = materialize(
        regions.groupBy("home", "digest", "length").agg(F.min("doc_id").alias("first")),
        "firsts",
    )
    home_sizes = (
        first_occurrences.groupBy("home")
        .agg(F.when(F.count("*") > 1, F.sum("length")).alias("size"))
        .dropna()
    )
    return first_occurrences.select("digest", "first"), materialize(home_sizes, "homes")


def _split_at_anchors(min_bytes: int, share: float, batches: Batches) -> Batches:
    """Split regions into runs of windows with the same anchor, using that anchor as the new `home` key."""
    for chunk in arrays.rechunk_batches(batches, arrays.CHUNK_BYTES // min_bytes):
        (keys, row, tag), (data, offsets) = _extract_anchors(
            min_bytes, share, chunk["text"]
        ), arrays.to_byte_buffer(chunk["text"])
        run_offsets = tag >> _COUNT_BITS
        sizes = tag % (1 << _COUNT_BITS) + min_bytes
        texts = arrays.to_binary_array(
            data[arrays.concat_ranges(offsets[row] + run_offsets, sizes)],
            arrays.lengths_to_offsets(sizes),
        )
        columns = [
            chunk["doc_id"].take(row),
            chunk["start"].to_numpy()[row] + run_offsets,
            keys.view(np.int64),
            texts,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "home", "text"])


def _drop_false_positives(min_bytes: int, batches: Batches) -> Batches:
    """Drop false-positive regions using anchors too dense to shuffle. The input must be sorted by `home`."""
    for chunk in arrays.rechunk_batches(batches, arrays.CHUNK_BYTES // 2):
        (keys, row, _), home = (
            _extract_anchors(min_bytes, _DENSE_ANCHORS, chunk["text"]),
            chunk["home"].to_numpy(),
        )
        # Always keep the first and last home, since they may span chunk boundaries.
        keep_mask = (home == home[0]) | (home == home[-1])
        key_codes = pd.factorize(keys)[0]
        keep_mask[row[np.bincount(key_codes)[key_codes] > 1]] = True
        yield chunk.filter(keep_mask)


class _Shard:
    """The distinct regions of one task, concatenated on disk."""

    def __init__(self, batches: Batches, min_bytes: int):
        buffers = [
            spill.SpillBuffer(dtype)
            for dtype in (np.uint16, np.int32, np.int64, np.int64, f"V{_DIGEST_BYTES}")
        ]
        text, region_at, starts, doc_ids, digests = buffers
        for chunk in arrays.rechunk_batches(batches, spill.BLOCK):
            data, offsets = arrays.to_byte_buffer(chunk["text"])
            sizes = np.diff(offsets)
            row_indices = np.arange(chunk.num_rows)
            has_window = arrays.concat_ranges(min_bytes - sizes, sizes + 1) <= 0
            region_at.append(
                np.where(
                    has_window, np.repeat(row_indices + starts.length, sizes + 1), -1
                )
            )
            starts.append(text.length + offsets[:-1] + row_indices)
            text.append(
                np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
            )
            doc_ids.append(chunk["doc_id"].to_numpy())
            digests.append(
                arrays.to_byte_buffer(chunk["digest"])[0].view(f"V{_DIGEST_BYTES}")
            )
        text.append([0])
        region_at.append([-1])
        self._min_bytes = min_bytes
        self._text, self._region_at, self._starts, self._doc_ids, self._digests = (
            buffer.finish() for buffer in buffers
        )

    def _repeats(
        self, suffix_array: np.ndarray, lcps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the position, LCP interval and document id of each repeated window, one block at a time."""
        num_intervals = 0
        for block in spill.blocks(len(suffix_array)):
            is_match = np.append(
                lcps[block.start : block.stop + 1] >= self._min_bytes, False
            )
            matches_prev = is_match[: block.stop - block.start]
            matches_next = is_match[1 : block.stop - block.start + 1]
            interval = num_intervals + np.cumsum(matches_next & ~matches_prev)
            rows = np.flatnonzero(matches_prev | matches_next)
            num_intervals = interval[-1]
            positions = suffix_array[block][rows]
            region = self._region_at[positions]
            yield positions[region >= 0], interval[rows[region >= 0]], self._doc_ids[
                region[region >= 0]
            ]

    def losses(self) -> Batches:
        """Yield runs of windows that also occur in a document with a lower id, as offsets within their regions."""
        suffix_array, lcps = sort_suffixes(self._text, _FIRST_BYTE + 256)
        min_doc_ids = spill.zeros(len(suffix_array) // 2 + 1, np.int64)
        is_duplicate = spill.zeros(len(suffix_array), bool)
        min_doc_ids[:] = np.iinfo(np.int64).max
        for _, interval, doc_id in self._repeats(suffix_array, lcps):
            np.minimum.at(min_doc_ids, interval, doc_id)
        for positions, interval, doc_id in self._repeats(suffix_array, lcps):
            is_duplicate[positions] = doc_id > min_doc_ids[interval]

        for block in spill.blocks(len(is_duplicate)):
            starts, num_windows = arrays.runs(is_duplicate[block])
            positions = (starts + block.start)[is_duplicate[block][starts]]
            num_windows = num_windows[is_duplicate[block][starts]]
            region = self._region_at[positions]
            digests = arrays.to_binary_array(
                self._digests[region].view(np.uint8),
                np.arange(len(positions) + 1) * _DIGEST_BYTES,
            )
            columns = [
                digests,
                self._doc_ids[region],
                positions - self._starts[region],
                num_windows + self._min_bytes - 1,
            ]
            yield pa.record_batch(columns, names=["digest", "doc_id", "offset", "size"])


def _find_repeats_by_suffix_sort(
    regions: DataFrame, home_sizes: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """For the given homes, find the spans of each region's first occurrence that duplicate text in other regions."""
    num_shards = estimate_num_partitions(
        regions.sparkSession, home_sizes.agg(F.sum("size")).first()[0] or 0, shard_bytes
    )
    distinct_regions = regions.groupBy("home", "digest", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    sharded = distinct_regions.repartition(num_shards, "home").join(
        home_sizes.hint("shuffle_hash"), "home", "left_semi"
    )
    duplicate_spans = map_batches(
        sharded.sortWithinPartitions("home"),
        lambda batches: _Shard(
            _drop_false_positives(min_bytes, batches), min_bytes
        ).losses(),
        "digest binary, doc_id bigint, offset bigint, size bigint",
    )
    return materialize(duplicate_spans, "losses")


def _find_duplicate_spans(
    regions: DataFrame, min_bytes: int, shard_bytes: int, max_home_bytes: int
) -> Iterator[DataFrame]:
    """Yield duplicate spans (`doc_id`, `start`, `end`), which may overlap.

    A region is suffix-sorted only for its first document; copies in later documents are removed whole. To handle
    skew, first occurrences in an oversized home are repartitioned by anchor, and finally by individual window.
    """
    for next_share in (_SPARSE_ANCHORS, 1.0, None):
        first_occurrences, home_sizes = _find_first_occurrences(regions)
        with_first_doc = lookup_join(regions, first_occurrences, ["digest"])
        yield with_first_doc.where("doc_id > first").selectExpr(
            "doc_id", "start", "start + length AS end"
        )

        is_oversized = (F.col("size") > max_home_bytes) & F.lit(next_share is not None)
        duplicate_spans = _find_repeats_by_suffix_sort(
            regions, home_sizes.where(~is_oversized), min_bytes, shard_bytes
        )
        yield regions.join(duplicate_spans, ["digest", "doc_id"]).selectExpr(
            "doc_id", "start + offset", "start + offset + size"
        )

        if home_sizes.where(is_oversized).isEmpty():
            return
        skewed_regions = regions.join(
            broadcast_if_small(home_sizes.where(is_oversized)), "home", "left_semi"
        )
        regions_to_split = skewed_regions.join(
            first_occurrences.withColumnRenamed("first", "doc_id"),
            ["digest", "doc_id"],
            "left_semi",
        )
        schema = "doc_id bigint, start bigint, home bigint, text binary"
        regions = _stored(
            map_batches(
                regions_to_split,
                partial(_split_at_anchors, min_bytes, next_share),
                schema,
            )
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("apart", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("apart").over(doc_window)
    )
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    max_home_bytes: int = MAX_HOME_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a lower id.

    Returns one row per document: `doc_id`, its UTF-8 length `n_bytes`, the sorted maximal removed `spans`
    (`start`, `end`), and the remaining bytes as `kept`, which is binary because a span may end mid-character.
    Matches are computed on the original input, and repeats within a single document are kept.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must have at least 8 bytes")
    docs = select_texts_by_id(docs)
    duplicate_spans = _find_duplicate_spans(
        _find_candidate_regions(docs, min_bytes), min_bytes, shard_bytes, max_home_bytes
    )
    spans = _merge_spans(reduce(DataFrame.union, duplicate_spans))
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    kept_segments_expr = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, n_bytes),
        (start, end) -> string(substring(bytes, int(start) + 1, int(end - start))))"""
    return (
        docs.selectExpr(
            "doc_id", "binary(text) AS bytes", "bigint(octet_length(text)) AS n_bytes"
        )
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "spans",
            f"binary(array_join({kept_segments_expr}, '')) AS kept",
        )
    )
