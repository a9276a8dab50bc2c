"""Distributed detection of 64-bit keys that occur in more than one document.

A *posting* consists of a key, a document id and a caller-defined tag. There is about one per ten bytes of text,
so they are shuffled as packed binary columns rather than individual rows. They are first partitioned by key and
counted. Postings with a shared key are then shuffled back to the shard of their source text chunk.

To avoid skew, a hot key (one that is frequent within a chunk) sends only a partial count to its shard. Its postings
are salted across shards and joined with the total on return, so even a key in a third of all documents overloads no shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm import arrays
from strata.llm.frames import Batches, map_batches, map_groups, estimate_num_partitions

Postings = dict[str, np.ndarray]
# Maps texts to the unsigned key, text index and tag of each posting, ordered by text.
Extract = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

POSTINGS_PER_SHARD = 500_000
# Above this many shards, postings are shuffled in multiple hops to keep the packed rows large.
FAN_OUT = 2_048

_FREQUENT_KEY_THRESHOLD = 8
# `weight` is 1 for a regular posting, 0 for a hot-key posting pending its total, and above 1 for a partial count.
_POSTING_DTYPES = {
    "key": np.uint64,
    "doc_id": np.int64,
    "tag": np.int64,
    "weight": np.int32,
    "origin": np.int32,
}
_AGGREGATE_DTYPES = {"holders": np.int64, "leader": np.int64, "leader_tag": np.int64}


def take(postings: Postings, indices: np.ndarray) -> Postings:
    return {name: column[indices] for name, column in postings.items()}


def _hash_to_bucket(value: int, num_buckets: int) -> int:
    return int(arrays.mix64(np.array([value]).view(np.uint64))[0]) % num_buckets


@dataclass(frozen=True)
class _ShuffleStage:
    """A forward or return shuffle that routes postings with these `columns` to the shard computed by `address`."""

    columns: dict[str, type]
    address: Callable[[Postings, int], np.ndarray]
    shards: int
    fan_out: int

    @property
    def schema(self) -> str:
        return "route bigint, " + ", ".join(f"{name} binary" for name in self.columns)

    @property
    def _spans(self) -> list[int]:
        """The number of destination shards covered by one packed row at each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def pack(self, postings: Postings, sender_id: int, hop: int = 0) -> pa.Table:
        """Pack postings into one row per shard range. The hash of `sender_id` picks the relay within each range."""
        span = self._spans[hop]
        range_ids = (
            self.address(postings, self.shards).astype(np.int64, copy=False) // span
        )
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        starts, lengths = arrays.runs(range_ids[order])
        columns = {
            name: postings[name].astype(dtype, copy=False)[order]
            for name, dtype in self.columns.items()
        }
        packed_columns = {
            name: arrays.to_binary_array(column, arrays.lengths_to_offsets(lengths))
            for name, column in columns.items()
        }
        return pa.table(
            {
                "route": range_ids[order[starts]] * span
                + _hash_to_bucket(sender_id, span),
                **packed_columns,
            }
        )

    def deliver(
        self,
        packed_df: DataFrame,
        process_shard: Callable[[Postings, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and call `process_shard` with each shard's postings and id."""

        def unpack_and_apply(
            handler: Callable[[Postings, int], pa.Table], group: pa.Table
        ) -> pa.Table:
            postings = {
                name: arrays.to_byte_buffer(group[name])[0].view(dtype)
                for name, dtype in self.columns.items()
            }
            return handler(postings, group["route"][0].as_py())

        relays = [
            (partial(self.pack, hop=hop), self.schema)
            for hop in range(1, len(self._spans))
        ]
        for handler, output_schema in [*relays, (process_shard, schema)]:
            packed_df = map_groups(
                packed_df.repartition(self.shards, "route"),
                ["route"],
                partial(unpack_and_apply, handler),
                output_schema,
            )
        return packed_df


def _key_shard(postings: Postings, shards: int) -> np.ndarray:
    salted_keys = postings["key"] + (
        postings["doc_id"] * (postings["weight"] == 0)
    ).view(np.uint64)
    return (salted_keys * arrays.GOLDEN >> 32) * np.uint64(shards) >> 32


def _count_frequent(postings: Postings) -> Postings:
    """Pre-aggregate hot keys, splitting each count across appended copies of the key's first and last posting.

    `postings` must be ordered by document.
    """
    sorted_keys = np.sort(postings["key"])
    hot_keys = np.unique(
        sorted_keys[_FREQUENT_KEY_THRESHOLD:][
            sorted_keys[_FREQUENT_KEY_THRESHOLD:]
            == sorted_keys[:-_FREQUENT_KEY_THRESHOLD]
        ]
    )
    key_indices = arrays.lookup_indices(hot_keys, postings["key"])
    hot_rows = np.flatnonzero(key_indices >= 0)
    hot_rows = hot_rows[np.argsort(key_indices[hot_rows], kind="stable")]
    starts, counts = arrays.runs(key_indices[hot_rows])
    copied_rows = hot_rows[np.append(starts, starts + counts - 1)]
    weights = [key_indices < 0, counts // 2, counts - counts // 2]
    extended = {
        name: np.append(column, column[copied_rows])
        for name, column in postings.items()
    }
    return extended | {"weight": np.concatenate(weights)}


def _emit_postings(extract: Extract, out: _ShuffleStage, batches: Batches) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        (keys, text_indices, tags), doc_ids = (
            extract(chunk["text"]),
            chunk["doc_id"].to_numpy(),
        )
        postings = _count_frequent(
            {"key": keys, "doc_id": doc_ids[text_indices], "tag": tags}
        )
        postings["origin"] = np.full(
            len(postings["key"]), _hash_to_bucket(doc_ids[0], out.shards), np.int32
        )
        yield from out.pack(postings, doc_ids[0]).to_batches()


def _count(back: _ShuffleStage, postings: Postings, shard: int) -> pa.Table:
    keys = postings["key"]
    weights = postings["weight"]
    sorted_keys = np.sort(keys[weights > 0])
    duplicate_keys = pd.unique(
        np.append(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys[weights > 1]
        )
    )
    key_indices = arrays.lookup_indices(duplicate_keys, keys)
    rows = np.flatnonzero((weights > 0) & (key_indices >= 0))
    duplicates = take(postings, rows)
    key_indices = key_indices[rows]

    leader, leader_tag = np.full((2, len(duplicate_keys)), np.iinfo(np.int64).max)
    np.minimum.at(leader, key_indices, duplicates["doc_id"])
    is_leader = duplicates["doc_id"] == leader[key_indices]
    np.minimum.at(leader_tag, key_indices[is_leader], duplicates["tag"][is_leader])
    duplicates |= take(
        {
            "holders": np.bincount(key_indices, duplicates["weight"]),
            "leader": leader,
            "leader_tag": leader_tag,
        },
        key_indices,
    )
    is_shared = np.bincount(key_indices, ~is_leader) > 0
    duplicates["key"] *= duplicates["weight"] > 1

    resolved = take(duplicates, np.flatnonzero(is_shared[key_indices]))
    pending = take(postings, np.flatnonzero(weights == 0))
    zero_fill = np.zeros_like(pending["doc_id"])
    return back.pack(
        {
            name: np.append(column, pending.get(name, zero_fill))
            for name, column in resolved.items()
        },
        shard,
    )


def _summarise_postings(
    summarise: Callable[[Postings], pa.Table], postings: Postings, _: int
) -> pa.Table:
    count_rows = np.flatnonzero(postings["weight"] > 1)
    pending_rows = np.flatnonzero(postings["weight"] == 0)
    hot_keys, first_indices = np.unique(postings["key"][count_rows], return_index=True)
    source_rows = np.arange(len(postings["key"]))
    source_rows[pending_rows] = np.append(count_rows[first_indices], -1)[
        arrays.lookup_indices(hot_keys, postings["key"][pending_rows])
    ]
    rows = np.flatnonzero((postings["weight"] <= 1) & (source_rows >= 0))
    aggregates = {name: postings[name][source_rows[rows]] for name in _AGGREGATE_DTYPES}
    return summarise(
        {"doc_id": postings["doc_id"][rows], "tag": postings["tag"][rows], **aggregates}
    )


def aggregate_shared_postings(
    docs: DataFrame,
    extract: Extract,
    estimated_postings: int,
    summarise: Callable[[Postings], pa.Table],
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Aggregate the postings whose key occurs in more than one document.

    `docs` has one `text` per distinct `doc_id`, yielding about `estimated_postings` postings in total. `summarise`
    receives all shared postings for a subset of the documents: their `doc_id` and `tag`, the key's posting count
    (`holders`), and its smallest document id and tag (`leader`, `leader_tag`). It returns rows matching `schema`.
    """
    shards = estimate_num_partitions(
        docs.sparkSession, estimated_postings, POSTINGS_PER_SHARD
    )
    out = _ShuffleStage(_POSTING_DTYPES, _key_shard, shards, fan_out)
    back = _ShuffleStage(
        _POSTING_DTYPES | _AGGREGATE_DTYPES,
        lambda postings, _: postings["origin"],
        shards,
        fan_out,
    )
    # Sort so that a retried task produces the same chunks and routes each posting to the same shard.
    packed_df = map_batches(
        docs.sortWithinPartitions("doc_id"),
        partial(_emit_postings, extract, out),
        out.schema,
    )
    return back.deliver(
        out.deliver(packed_df, partial(_count, back), back.schema),
        partial(_summarise_postings, summarise),
        schema,
    )
