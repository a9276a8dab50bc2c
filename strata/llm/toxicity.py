"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on binary features for the first three occurrences of each word, prefix and suffix.
Weights are sparse and non-negative, so non-toxic text neither dilutes a toxic score nor accumulates into one.

Identity terms are common in toxic examples, so a naive model would learn them as toxic. To reduce this bias, each
labelled sentence with an identity term is paired with a copy that swaps it for another, and the loss penalises the
squared difference between their logits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.frames import (
    Batches,
    map_batches,
    prepare_workers,
    text_or_empty,
    select_texts_by_id,
)
from strata.llm.identity_terms import IDENTITY_TERMS, IdentitySwap
from strata.session import materialize

THRESHOLD = 0.3
# The training data collected to the driver has at most MAX_EXAMPLES * MAX_FEATURES entries.
MAX_EXAMPLES, MAX_FEATURES = 20_000, 2_048

# A feature's low bits encode whether it is the first, second or third occurrence of its term in a text.
_PREFIX_BYTES = range(3, 9)
_SUFFIX_BYTES = 4
_REPEATS = 0b11
_SWAPS_PER_SENTENCE = 4
_FIT_STEPS, _STEP_SIZE = 600, 0.15
# L1 penalty per unit of weight, relative to the log loss summed over all examples.
_WEIGHT_PENALTY = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for hashed features, plus a bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        logits = np.full(len(texts), self.bias)
        for rows in arrays.slice_by_bytes(texts):
            text_idx, feature_idx = _extract_known_features(texts[rows], self.features)
            logits[rows] += np.bincount(
                text_idx, self.weights[feature_idx], rows.stop - rows.start
            )
        return _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and term hashes for words, prefixes and suffixes. Words are lowercased alphanumeric runs."""
    data, offsets = arrays.to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    starts, lengths, counts = arrays.find_words(is_word_byte, offsets)
    uint64_view = arrays.sliding_uint64(data)
    text_idx = arrays.lengths_to_parent_indices(counts)

    yield text_idx, arrays.hash_spans(uint64_view, starts, lengths).view(
        np.int64
    ) & ~_REPEATS
    prefixes = uint64_view[starts]
    suffixes = uint64_view[np.maximum(starts + lengths - _SUFFIX_BYTES, 0)]
    for affix_type, (affixes, size) in enumerate(
        [*((prefixes, size) for size in _PREFIX_BYTES), (suffixes, _SUFFIX_BYTES)]
    ):
        long_words = np.flatnonzero(lengths > size)
        hashes = (
            affixes.take(long_words) & arrays.BYTE_MASKS[size]
        ) * arrays.GOLDEN + np.uint64(affix_type << 8)
        yield text_idx.take(long_words), hashes.view(np.int64) & ~_REPEATS


def _occurrences_to_features(
    text_idx: np.ndarray, term_idx: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert occurrences of `terms[term_idx]` to text indices and features, sorted by text index."""
    pairs, counts = np.unique(text_idx << 32 | term_idx, return_counts=True)
    pairs = np.repeat(pairs, counts := np.minimum(counts, _REPEATS))
    return pairs >> 32, terms[pairs & 0xFFFFFFFF] | arrays.concat_ranges(0, counts)


def _extract_known_features(
    texts: pa.Array, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature index of each `known` feature found, sorted by text index."""
    terms, matches = np.unique(known & ~_REPEATS), []
    for text_idx, hashes in _extract_terms(texts):
        term_idx = arrays.lookup_indices(terms, hashes)
        matches.append((text_idx[term_idx >= 0], term_idx[term_idx >= 0]))
    text_idx, features = _occurrences_to_features(
        *np.concatenate(matches, axis=1), terms
    )
    feature_idx = arrays.lookup_indices(known, features)
    return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _build_feature_lists(texts: pa.Array, known: np.ndarray) -> pa.Array:
    text_idx, feature_idx = _extract_known_features(texts, known)
    return arrays.to_list_array(
        feature_idx.astype(np.int32),
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
    )


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's document count, toxic document count and toxic votes. Shorter texts get larger votes."""
    for chunk in arrays.rechunk_batches(batches, arrays.CHUNK_BYTES // 2):
        text_idx, hashes = np.concatenate(list(_extract_terms(chunk["text"])), axis=1)
        text_idx, features = _occurrences_to_features(text_idx, *pd.factorize(hashes))
        (feature_idx, distinct_features), toxic = (
            pd.factorize(features),
            chunk["toxic"].to_numpy()[text_idx],
        )
        votes = toxic * 10**6 // np.sqrt(np.bincount(text_idx))[text_idx]
        counts = (
            np.bincount(feature_idx, weights).astype(np.int64)
            for weights in (None, toxic, votes)
        )
        yield pa.record_batch(
            [distinct_features, *counts], names=["feature", "texts", "toxic", "votes"]
        )


def _featurize_batches(known: np.ndarray, batches: Batches) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        yield chunk.drop_columns("text").append_column(
            "features", _build_feature_lists(chunk["text"], known)
        )


def _build_counterfactual_pairs(
    known: np.ndarray, swap: IdentitySwap, batches: Batches
) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        pairs = [
            (sentence, swap.swapped(sentence, row["doc_id"] + swap_idx))
            for row in chunk.to_pylist()
            for sentence in swap.sentences(row["text"])
            for swap_idx in range(_SWAPS_PER_SENTENCE)
        ]
        if pairs:
            columns = [
                _build_feature_lists(pa.array(sentences), known)
                for sentences in zip(*pairs, strict=True)
            ]
            yield pa.record_batch(columns, names=["original", "swapped"])


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled texts with the smallest id hashes. An id with conflicting labels is treated as toxic."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    sorted_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    return materialize(
        select_texts_by_id(docs).join(
            F.broadcast(sorted_labels.limit(max_examples)), "doc_id"
        ),
        "examples",
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select features that are frequent in toxic texts and rare in non-toxic ones."""
    counts = map_batches(
        sample,
        _count_features,
        "feature bigint, texts bigint, toxic bigint, votes bigint",
    )
    feature_scores = counts.groupBy("feature").agg(
        F.expr("sum(votes) * pow(sum(toxic) / (sum(texts) + 1), 4) AS merit")
    )
    top_features = (
        feature_scores.where("merit > 0")
        .orderBy(F.desc("merit"), "feature")
        .limit(max_features)
    )
    return top_features.toArrow()["feature"].to_numpy()


class _SparseBinaryMatrix:
    """A sparse binary matrix built from the non-zero column indices of each row."""

    def __init__(self, rows: pa.ChunkedArray, num_columns: int):
        self._height, self._width = len(rows), num_columns
        self._row = pc.list_parent_indices(rows).to_numpy()
        self._column = pc.list_flatten(rows).to_numpy()

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, column_weights[self._column], self._height)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._column, row_weights[self._row], self._width)


def _fit(
    examples: pa.Table, feature_diffs: pa.Table, num_features: int, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the L1 and pairing penalties with Adam, projecting onto non-negative weights."""
    features = _SparseBinaryMatrix(examples["features"], num_features)
    labels = examples["toxic"].to_numpy()
    removed = _SparseBinaryMatrix(feature_diffs["lost"], num_features)
    added = _SparseBinaryMatrix(feature_diffs["gained"], num_features)
    pair_weights = 2 * pairing * feature_diffs["count"].to_numpy() / _SWAPS_PER_SENTENCE
    # Features that also occur in non-toxic texts get a higher penalty, since long texts contain every common feature.
    l1_penalty = _WEIGHT_PENALTY * np.sqrt(1 + features.column_sums(1.0 - labels))

    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))
    weights = parameters[:-1]
    for step in range(1, _FIT_STEPS + 1):
        errors = _sigmoid(features.row_sums(weights) + parameters[-1]) - labels
        pair_gradient = pair_weights * (
            removed.row_sums(weights) - added.row_sums(weights)
        )
        weight_gradient = (
            features.column_sums(errors)
            + removed.column_sums(pair_gradient)
            - added.column_sums(pair_gradient)
            + l1_penalty
        )
        # Count the empty text as one extra non-toxic example.
        gradient = np.append(weight_gradient, errors.sum() + _sigmoid(parameters[-1]))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * min(1, 2 - 2 * step / _FIT_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on up to `max_examples` texts from `docs` that have a label in `labels` (`doc_id`, `toxic`).

    `pairing` weights a sentence's squared logit difference relative to an example's log loss; 0 disables it. Swaps
    that change the same features share one loss term, and only the `max_examples` most frequent terms are used.
    Null labels and labels for unknown documents are ignored. With no toxic examples, every score is near 0.
    """
    sample = _sample_labelled_texts(docs, labels, max_examples)
    features = _select_features(sample, max_features)
    examples = map_batches(
        sample,
        partial(_featurize_batches, features),
        "doc_id bigint, toxic int, features array<int>",
    )
    pairs = map_batches(
        sample,
        partial(_build_counterfactual_pairs, features, IdentitySwap(identity_terms)),
        "original array<int>, swapped array<int>",
    )
    # The model is linear, so only the feature difference matters and pairs with the same difference can be grouped.
    feature_diffs = (
        pairs.where("original != swapped")
        .selectExpr(
            "array_except(original, swapped) AS lost",
            "array_except(swapped, original) AS gained",
        )
        .groupBy("lost", "gained")
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(max_examples)
    )
    weights, bias = _fit(
        examples.toArrow().sort_by("doc_id"),
        feature_diffs.toArrow(),
        len(features),
        pairing,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    prepare_workers(docs.sparkSession)
    return toxicity(text_or_empty())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, full-text `score`, and `predicted` label, which is 1 if `score >= threshold`.

    Null or empty text gets the model's lowest score. Duplicate rows and rows with a null id are scored normally,
    and other columns are ignored.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Requires no shuffle."""
    return docs.where(_score(docs, model) < threshold)
