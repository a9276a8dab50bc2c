"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A byte-level model needs no tokenisation, has no out-of-vocabulary symbols, and grows far more slowly than the
corpus. Counting and estimation run in Spark, and the model is stored as sorted arrays of hashes.

Each text is padded with n - 1 start bytes and one end byte, neither of which occurs in UTF-8. Let a(g) be the
raw count for a highest-order n-gram, or the number of distinct preceding bytes for a lower-order one. Then

    p(w | c) = (a(cw) - D(a(cw))) / a(c*) + backoff(c) * p(w | c without its first byte)

The model stores the first term for each n-gram and the backoff weight for each context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.frames import Batches, map_batches, text_or_empty
from strata.session import materialize

MAX_ORDER = 5
# Models with up to this many entries (16 bytes each) are broadcast. Larger models are joined to the texts.
MAX_BROADCAST_ENTRIES = 8_000_000

# Key layout, from low to high bits: n-gram bytes (last byte lowest), length, context flag, language id.
_LENGTH_SHIFT = 40
_CONTEXT = 1 << 43
_LANGUAGE_SHIFT = 44
_MAX_LANGUAGES = 1 << 16
_START, _END = 0xFF, 0xFE
_ENTRIES_PER_ARRAY = 1 << 13
_KEYS_PER_FLUSH = 1 << 21
_CACHE_BITS = 21
# The xxHash64 primes and the seed that Spark uses.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as n-gram keys."""

    languages: tuple[str, ...]
    order: int

    def keys(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of the n-gram ending at each byte, including end bytes, and the key count per text."""
        data, offsets = arrays.to_byte_buffer(chunk["text"])
        sizes = np.diff(offsets) + 1
        padding = np.full(8, _START, np.uint8)
        padded = np.concatenate([padding, np.insert(data, offsets[1:], _END)])
        keys = np.ndarray(len(padded) - 8, ">i8", padded, 1, (1,)).astype(np.int64)
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        for position in range(self.order - 1):
            keys[starts[sizes > position] + position] |= -1 << 8 * (position + 1)
        keys &= _byte_mask(self.order)
        keys |= np.repeat(
            self.numbers(chunk) << _LANGUAGE_SHIFT | self.order << _LENGTH_SHIFT, sizes
        )
        return keys, sizes

    def numbers(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Return each text's language id, or -1 if the language is unknown."""
        language_ids = pc.index_in(chunk["lang"], pa.array(self.languages, pa.string()))
        return language_ids.fill_null(-1).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with `entries` values. `table` has one row of sorted `hashes` and `values` per hash range."""

    alphabet: NgramEncoder
    table: DataFrame
    entries: int


def _byte_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _hash(keys: np.ndarray) -> np.ndarray:
    """Compute Spark's `xxhash64` of 64-bit integers. The mapping is bijective, so keys never collide."""
    state = keys.view(np.uint64) * _PRIMES[1]
    state = ((state << 31 | state >> 33) * _PRIMES[0]) ^ (
        _PRIMES[4] + np.uint64(_SEED + 8)
    )
    state = (state << 27 | state >> 37) * _PRIMES[0] + _PRIMES[3]
    state = (state ^ state >> 33) * _PRIMES[1]
    state = (state ^ state >> 29) * _PRIMES[2]
    return (state ^ state >> 32).view(np.int64)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    codes, unique_keys = pd.factorize(keys)
    return unique_keys, np.bincount(codes, counts).astype(np.int64)


def _count(alphabet: NgramEncoder, batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts within a task, flushing partial counts to bound memory use."""
    partial_counts = []
    for chunk in arrays.rechunk_batches(batches):
        partial_counts.append(np.unique(alphabet.keys(chunk)[0], return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts) > _KEYS_PER_FLUSH:
            partial_counts = [_merge_counts(partial_counts)]
        if len(partial_counts[0][0]) > _KEYS_PER_FLUSH // 2:
            yield pa.record_batch(list(partial_counts.pop(0)), names=["key", "count"])
    if partial_counts:
        yield pa.record_batch(
            list(_merge_counts(partial_counts)), names=["key", "count"]
        )


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for all lower orders."""
    levels = [counts]
    for length in reversed(range(1, order)):
        suffix_key = F.col("key").bitwiseAND(~(0xFF << 8 * length)) - (
            1 << _LENGTH_SHIFT
        )
        levels.append(levels[-1].groupBy(suffix_key.alias("key")).count())
    return reduce(DataFrame.unionByName, levels)


def _compute_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+ in each `level` (a language and order).

    Falls back to half the count when the count-of-counts estimate is undefined or not between 0 and the count.
    """
    n = {count: F.count_if(F.col("count") == count) for count in range(1, 5)}
    base_discount = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = {
        count: count
        - (count + 1) * base_discount * F.try_divide(n[count + 1], n[count])
        for count in range(1, 4)
    }
    discounts = (
        F.when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)
        for count, estimate in estimates.items()
    )
    return ngrams.groupBy("level").agg(F.array(*discounts).alias("discounts"))


def _build_model_entries(ngrams: DataFrame) -> DataFrame:
    """Return the `hash` and `value` of each n-gram and context. Each window partition has at most 256 rows."""
    ngrams = ngrams.withColumn("level", F.shiftright("key", _LENGTH_SHIFT))
    context_window = Window.partitionBy("context")
    context_expr = f"shiftleft(level - 1, {_LENGTH_SHIFT}) | {_CONTEXT} | shiftright(key & {_byte_mask(MAX_ORDER)}, 8)"
    return (
        ngrams.join(F.broadcast(_compute_discounts(ngrams)), "level")
        .selectExpr(
            "key",
            "count",
            f"{context_expr} AS context",
            "discounts[int(least(count, 3)) - 1] AS discount",
        )
        .withColumn("total", F.sum("count").over(context_window))
        .withColumn(
            "freed",
            F.sum(F.col("discount").cast("decimal(20, 15)"))
            .over(context_window)
            .cast("double"),
        )
        .withColumn(
            "backoff",
            F.when(
                F.col("key") == F.min("key").over(context_window),
                F.expr("freed / total"),
            ),
        )
        .selectExpr(
            "stack(2, key, (count - discount) / total, context, backoff) AS (key, value)"
        )
        .dropna()
        .select(F.xxhash64("key").alias("hash"), "value")
    )


def _select_language_texts(docs: DataFrame) -> DataFrame:
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    return docs.select(
        F.col("doc_id").cast("bigint"), language, text_or_empty().alias("text")
    )


def train_language_model(docs: DataFrame, order: int = MAX_ORDER) -> LanguageModel:
    """Train a model per `lang` on the full `text` of every row. A null text or language is treated as empty."""
    docs = _select_language_texts(docs)
    languages = sorted(
        row.lang for row in docs.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if not 1 <= order <= MAX_ORDER or len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"A model has an order of 1 to {MAX_ORDER} and at most {_MAX_LANGUAGES} languages"
        )
    encoder = NgramEncoder(tuple(languages), order)

    partial_counts = map_batches(
        docs, partial(_count, encoder), "key bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "ngram-counts"
    )
    entries = materialize(
        _build_model_entries(
            materialize(_compute_adjusted_counts(counts, order), "ngrams")
        ),
        "ngram-values",
    )
    num_entries = entries.count()
    hash_range = F.shiftright(
        "hash", 63 - (num_entries // _ENTRIES_PER_ARRAY).bit_length()
    ).alias("range")
    entries_by_range = entries.groupBy(hash_range).agg(
        F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("sorted")
    )
    table = entries_by_range.selectExpr(
        "range", "sorted.hash AS hashes", "sorted.value AS values"
    )
    return LanguageModel(encoder, materialize(table, "language-model"), num_entries)


def _iter_lookup_hashes(
    keys: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of the n-gram suffixes and of their contexts for each order, lowest first."""
    language_bits = keys >> _LANGUAGE_SHIFT << _LANGUAGE_SHIFT
    for length in range(order):
        suffix_keys = (
            language_bits
            | (length + 1) << _LENGTH_SHIFT
            | keys & _byte_mask(length + 1)
        )
        yield _hash(suffix_keys), _hash(
            language_bits
            | _CONTEXT
            | length << _LENGTH_SHIFT
            | keys >> 8 & _byte_mask(length)
        )


class _Scorer:
    """Scores texts by binary search over sorted arrays, with a direct-mapped cache for frequent n-grams."""

    def __init__(self, alphabet: NgramEncoder, hashes: np.ndarray, values: np.ndarray):
        self._alphabet = alphabet
        self._hashes = hashes
        self._values = values
        self._cached_keys = np.zeros(1 << _CACHE_BITS, np.int64)
        self._cached_losses = np.zeros(1 << _CACHE_BITS)

    def _look_up(self, lookup_hashes: np.ndarray, default: float) -> np.ndarray:
        codes, unique_hashes = pd.factorize(lookup_hashes)
        positions = np.searchsorted(self._hashes, unique_hashes)
        matches = np.flatnonzero(positions < len(self._hashes))
        matches = matches[self._hashes[positions[matches]] == unique_hashes[matches]]
        values = np.full(len(unique_hashes), default)
        values[matches] = self._values[positions[matches]]
        return values[codes]

    def _losses(self, keys: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize(keys)
        probability = 1 / 256
        for suffix_hashes, context_hashes in _iter_lookup_hashes(
            unique_keys, self._alphabet.order
        ):
            probability = (
                self._look_up(suffix_hashes, 0.0)
                + self._look_up(context_hashes, 1.0) * probability
            )
        return -np.log(probability)[codes]

    def score(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys, sizes = self._alphabet.keys(chunk)
        slots = (keys.view(np.uint64) * arrays.GOLDEN >> 64 - _CACHE_BITS).view(
            np.int64
        )
        losses = self._cached_losses.take(slots)
        misses = np.flatnonzero(self._cached_keys.take(slots) != keys)
        losses[misses] = self._losses(keys[misses])
        self._cached_keys[slots[misses]], self._cached_losses[slots[misses]] = (
            keys[misses],
            losses[misses],
        )
        totals = np.add.reduceat(losses, arrays.lengths_to_offsets(sizes)[:-1])
        return chunk.drop_columns("text").append_column("log_loss", pa.array(totals))


def _score_with_broadcast_model(
    alphabet: NgramEncoder, model: Broadcast, batches: Batches
) -> Batches:
    return map(_Scorer(alphabet, *model.value).score, arrays.rechunk_batches(batches))


def _pack_blocks(batches: Batches) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        yield pa.record_batch(
            {"rows": arrays.to_list_array(chunk.to_struct_array(), [0, chunk.num_rows])}
        )


def _unpack_block(batch: pa.RecordBatch, row_index: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch["rows"][row_index].values)


def _build_lookup_requests(alphabet: NgramEncoder, batches: Batches) -> Batches:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            unique_keys = pd.unique(alphabet.keys(_unpack_block(batch, row_index))[0])
            lookup_hashes = pd.unique(
                np.ravel(list(_iter_lookup_hashes(unique_keys, alphabet.order)))
            )
            yield pa.record_batch(
                {"block": np.full(len(lookup_hashes), block_id), "hash": lookup_hashes}
            )


def _score_with_model_subsets(alphabet: NgramEncoder, batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            hashes, values = (
                field.to_numpy()
                for field in batch["excerpt"][row_index].values.flatten()
            )
            yield _Scorer(alphabet, hashes, values).score(
                _unpack_block(batch, row_index)
            )


def compute_log_losses(
    docs: DataFrame, model: LanguageModel, max_broadcast: int = MAX_BROADCAST_ENTRIES
) -> DataFrame:
    """Return each row's `doc_id`, `lang` and `log_loss`, the negative log probability of its full text.

    If the model is too large to broadcast, each block of texts is joined to only the entries it needs
    (Brants et al., EMNLP 2007), which gives identical scores. A null text or language is treated as empty,
    unknown languages use a uniform byte distribution, and other columns are ignored.
    """
    docs = _select_language_texts(docs)
    schema = "doc_id bigint, lang string, log_loss double"
    if model.entries <= max_broadcast:
        table = model.table.toArrow().sort_by("range")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            [pc.list_flatten(table[n]).to_numpy() for n in (1, 2)]
        )
        return map_batches(
            docs,
            partial(_score_with_broadcast_model, model.alphabet, broadcast_model),
            schema,
        )

    packed = map_batches(
        docs, _pack_blocks, f"rows array<{docs.schema.simpleString()}>"
    )
    blocks = materialize(
        packed.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
    )
    model_subsets = (
        map_batches(
            blocks,
            partial(_build_lookup_requests, model.alphabet),
            "block bigint, hash bigint",
        )
        .join(
            model.table.selectExpr(
                "inline(arrays_zip(hashes, values)) AS (hash, value)"
            ),
            "hash",
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("excerpt"))
    )
    blocks_with_subsets = blocks.join(model_subsets, "block", "left").withColumn(
        "excerpt", F.coalesce("excerpt", F.array())
    )
    return map_batches(
        blocks_with_subsets, partial(_score_with_model_subsets, model.alphabet), schema
    )
