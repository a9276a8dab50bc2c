"""Storage for a tokenized corpus in grammar-compressed shards, with random access by document.

A folder holds two Parquet tables. `shards` has one row per run of consecutive documents, with their ids and
lengths, a Re-Pair grammar of their tokens, and the expansion length of every rule. `parts` holds the global token
offset of each write partition. It is written last, so its absence indicates an incomplete write.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import arrays, tokens
from strata.llm.frames import (
    Batches,
    map_batches,
    estimate_num_partitions,
    select_texts_by_id,
    total_bytes,
    with_prefix_sum,
)
from strata.llm.grammar import Grammar, compress
from strata.sources.files import literal_path

SHARD_TOKENS = 1 << 19
# Row limit for broadcasting the partition offsets (two numbers per row). Larger tables use a shuffle join.
MAX_BROADCAST_PARTS = 2_000_000

_TEXT_BYTES_PER_TASK = 64 << 20
_ROW_GROUP_BYTES = 8 << 20
_SHARD = (
    "start bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "terminals bigint, rules binary, lengths binary, sequence binary"
)


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as four byte planes, so that each byte position is encoded separately."""
    planes = values.astype("<u4").ravel().view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<u4").ravel().astype(np.int64)


def _build_shard(
    start: int, doc_ids: np.ndarray, doc_tokens: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    grammar = compress(ids)
    doc_metadata = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "doc_ids": doc_ids,
        "doc_tokens": doc_tokens,
    }
    packed = {
        name: _pack_byte_planes(getattr(grammar, name))
        for name in ("rules", "lengths", "sequence")
    }
    return pa.RecordBatch.from_pylist(
        [{"start": start, **doc_metadata, "terminals": grammar.terminals, **packed}]
    )


def _encode_shards(
    vocabulary: str, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    tokens_written = 0
    for chunk in arrays.rechunk_batches(batches):
        ids, offsets = tokens.encoder(vocabulary).encode(chunk["text"], end_id)
        doc_ids = chunk["doc_id"].to_numpy()
        doc_tokens = np.diff(offsets)
        for rows in arrays.slice_by_weight(doc_tokens, shard_tokens):
            start = offsets[rows.start]
            end = offsets[rows.stop]
            yield _build_shard(
                tokens_written + start, doc_ids[rows], doc_tokens[rows], ids[start:end]
            )
        tokens_written += len(ids)


def _decode_shard(shard: dict, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Yield one batch per consecutive run of requested documents."""
    rules, lengths, sequence = (
        _unpack_byte_planes(shard[name]) for name in ("rules", "lengths", "sequence")
    )
    grammar = Grammar(shard["terminals"], rules.reshape(-1, 2), lengths, sequence)
    doc_ids = np.array(shard["doc_ids"])
    offsets = arrays.lengths_to_offsets(shard["doc_tokens"])
    is_selected = (
        np.ones(len(doc_ids), bool) if wanted is None else np.isin(doc_ids, wanted)
    )
    for run_start, count in zip(*arrays.runs(is_selected), strict=True):
        if is_selected[run_start]:
            bounds = offsets[run_start : run_start + count + 1]
            ids = arrays.to_binary_array(
                grammar.expand(bounds[0], bounds[-1]).astype("<u4", copy=False),
                bounds - bounds[0],
            )
            columns = [
                doc_ids[run_start : run_start + count],
                shard["start"] + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _decode_shards(wanted: np.ndarray | None, batches: Batches) -> Batches:
    for batch in batches:
        for row in range(batch.num_rows):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield from _decode_shard(shard, wanted)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD}, part int").parquet(
        literal_path(f"{folder}/shards")
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    A shard holds whole documents and at most `shard_tokens` tokens, unless a single document exceeds that limit.
    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_texts_by_id(docs)
    num_partitions = estimate_num_partitions(
        spark, total_bytes(docs), _TEXT_BYTES_PER_TASK
    )
    sorted_docs = docs.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    encode = partial(
        _encode_shards, vocabulary or tokens.default_vocabulary(), end_id, shard_tokens
    )
    shards = map_batches(sorted_docs, encode, _SHARD).withColumn(
        "part", F.spark_partition_id()
    )
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    shards.write.options(**write_options).parquet(
        f"{folder}/shards", compression="none"
    )

    doc_sizes = _read_shards(spark, folder).select(
        "part", F.explode("doc_tokens").alias("size")
    )
    partition_totals = doc_sizes.groupBy("part").agg(F.sum("size").alias("n_tokens"))
    with_prefix_sum(partition_totals, "start", "n_tokens", "part").write.parquet(
        f"{folder}/parts"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and token `ids` from a folder.

    Token ids are little-endian unsigned 32-bit integers. If `doc_ids` is given, only the matching shards are
    opened and only those documents' tokens are expanded.
    """
    shards, wanted = _read_shards(spark, folder), None
    if doc_ids is not None:
        wanted = np.array(sorted(doc_ids), np.int64)
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        in_range = (last_id >= min(doc_ids, default=0)) & (
            first_id <= max(doc_ids, default=0)
        )
        doc_ids_col = F.lit(wanted.tolist()).cast("array<bigint>")
        shards = shards.filter(
            in_range
            & F.exists(doc_ids_col, lambda doc_id: doc_id.between(first_id, last_id))
        )

    part_offsets = spark.read.parquet(literal_path(f"{folder}/parts")).selectExpr(
        "part", "start AS part_start"
    )
    with_offsets = shards.join(
        (
            F.broadcast(part_offsets)
            if part_offsets.count() <= MAX_BROADCAST_PARTS
            else part_offsets
        ),
        "part",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        with_offsets.withColumn("start", F.expr("part_start + start")),
        partial(_decode_shards, wanted),
        schema,
    )
