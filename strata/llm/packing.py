"""Pack tokenised documents into fixed-length sequences.

Documents are first split into pieces at multiples of the capacity. The cutting-stock solver needs only the
histogram of piece lengths. Its patterns are converted to a small slot table, and the n-th piece of each length
is assigned to the n-th slot of that length. Pieces that fit no low-padding pattern are concatenated after the
others and split again at sequence boundaries, which keeps padding low for any length distribution.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import arrays, tokens
from strata.llm.cutting_stock import plan_patterns
from strata.llm.frames import Batches, map_batches, select_texts_by_id, with_prefix_sum
from strata.session import create_local_dataframe, materialize

CAPACITY = 1024
# Maximum fraction of a sequence that a pattern may leave as padding to avoid splitting its pieces.
MAX_PADDING = 0.02

_PIECES_PER_BUCKET = 2_000
_SLOTS = "length bigint, first_rank bigint, pieces bigint, per_sequence bigint, first_position bigint"


def _tokenize_and_split(
    vocabulary: str, end_id: int, capacity: int, stored_as: np.dtype, batches: Batches
) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        token_ids, offsets = tokens.encoder(vocabulary).encode(chunk["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = arrays.lengths_to_parent_indices(piece_counts)
        starts = arrays.concat_ranges(0, piece_counts) * capacity
        piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
        pieces = arrays.to_binary_array(token_ids.astype(stored_as), piece_offsets)
        columns = [
            chunk["doc_id"].take(doc_indices),
            starts,
            np.diff(piece_offsets),
            doc_lengths[doc_indices],
            pieces,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _slots(histogram: np.ndarray, max_padding: int) -> Iterator[tuple[int, ...]]:
    """Yield runs of equal-length slots. Positions are global offsets across all sequences, including padding."""
    patterns, remaining_counts = plan_patterns(histogram, max_padding)
    capacity = len(histogram) - 1
    next_rank = Counter()
    num_sequences = 0
    for pattern, repeats in sorted(patterns.items(), reverse=True):
        position = num_sequences * capacity
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[
                length
            ], repeats * per_sequence, per_sequence, position
            next_rank[length] += repeats * per_sequence
            position += length * per_sequence
        num_sequences += repeats
    position = num_sequences * capacity
    for length, num_pieces in reversed(list(enumerate(remaining_counts.tolist()))):
        if num_pieces:
            yield length, next_rank[length], num_pieces, num_pieces, position
            position += length * num_pieces


def _rank_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are ranked in separate buckets to avoid skew."""
    bucket_counts = enumerate((histogram // _PIECES_PER_BUCKET + 1).tolist())
    bucket_counts_df = create_local_dataframe(
        pieces.sparkSession,
        bucket_counts,
        StructType.fromDDL("length bigint, buckets bigint"),
    )
    bucket = F.pmod(F.xxhash64("doc_id", "start"), "buckets")
    bucketed = pieces.join(F.broadcast(bucket_counts_df), "length").withColumn(
        "bucket", bucket
    )
    offsets = with_prefix_sum(
        bucketed.groupBy("length", "bucket").count(),
        "earlier",
        "count",
        "bucket",
        ["length"],
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "bucket").orderBy("doc_id", "start")
        )
        - 1
    )
    ranked = bucketed.withColumn("within", rank_in_bucket).join(
        offsets, ["length", "bucket"]
    )
    return ranked.select(*pieces.columns, F.expr("earlier + within AS rank"))


def _assign_slots(
    ranked: DataFrame, slots: DataFrame, capacity: int, bytes_per_token: int
) -> DataFrame:
    """Assign each piece to its slot, splitting it in two if the slot crosses a sequence boundary."""
    position_expr = f"first_position + turn DIV per_sequence * {capacity} + turn % per_sequence * length"
    return (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("turn", F.expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .withColumn("position", F.expr(position_expr))
        .withColumn(
            "head", F.expr(f"least(length, {capacity} - position % {capacity})")
        )
        .selectExpr("*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped) * {bytes_per_token} + 1, int(taken) * {bytes_per_token}) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
        )
    )


def _widen_to_uint32(stored_as: np.dtype) -> Column:
    @F.arrow_udf("binary")
    def widen(token_ids: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(token_ids)
        return arrays.to_binary_array(
            data.view(stored_as).astype("<u4"), offsets // stored_as.itemsize
        )

    return widen("ids")


def pack_documents(
    docs: DataFrame,
    end_id: int,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the results into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, its `ids` as little-endian
    uint32 values, `doc_tokens`, and its `sequence_id` and `offset`, both contiguous from 0. The padding fraction
    is at most `max_padding` in every sequence except the last. The result is independent of input row order.

    Null text is treated as empty and produces only `end_id`. Rows with a null id are dropped, duplicate ids are
    deduplicated by keeping the greatest text, and other columns are ignored.
    """
    vocabulary = vocabulary or tokens.default_vocabulary()
    stored_as = tokens.get_token_dtype(vocabulary, end_id)
    tokenize = partial(_tokenize_and_split, vocabulary, end_id, capacity, stored_as)
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    pieces = materialize(
        map_batches(select_texts_by_id(docs), tokenize, schema), "pieces"
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = create_local_dataframe(
        docs.sparkSession,
        _slots(histogram, int(max_padding * capacity)),
        StructType.fromDDL(_SLOTS),
    )
    packed = _assign_slots(
        _rank_by_length(pieces, histogram), slots, capacity, stored_as.itemsize
    )
    return packed.withColumn("ids", _widen_to_uint32(stored_as))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `ids` padded to `capacity`, and piece `lengths` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        F.col("parts")["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("parts")["length"].alias("lengths")
    )
