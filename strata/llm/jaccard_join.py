"""Find groups of near-duplicate documents with an exact similarity join on parity sketches.

1. Split each document's sketch into segments (`parity_sketch`). Similar documents in a size band differ in
   fewer than p segments, so by the pigeonhole principle they match on one of their p rarest segments.
2. Choose one representative for documents with identical shingle sets. Assign it to the candidate *pool* of
   each of its rare segments, keyed by the smallest id of any document with that segment. A pair that matches
   on a thousand segments therefore still shares only a few pools.
3. Partition pools into tiles of bounded size. Within a tile, prune most pairs by Hamming distance and verify
   the rest. Each tile emits a spanning forest instead of all matching pairs.
4. Merge the forests into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import arrays
from strata.llm.frames import (
    Batches,
    map_batches,
    map_groups,
    deduplicate_by_id,
    select_texts_by_id,
    exclude_ids,
)
from strata.llm.parity_sketch import BAND_BITS, SimilarityConfig
from strata.llm.shared_keys import Postings, aggregate_shared_postings, take
from strata.operators.components import connected_components
from strata.operators.skew import broadcast_if_small, lookup_join
from strata.session import materialize

# Target weight of one side of a tile. A document's weight is its shingle count plus a fixed cost for its pairs.
BLOCK_WEIGHT, _DOCUMENT_WEIGHT = 600_000, 150

_FINGERPRINT_COLUMNS = ["n_shingles", "low_sum", "high_sum"]


def _compute_fingerprints(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in arrays.rechunk_batches(batches):
        hashes, sizes = similarity.shingles(chunk["text"])
        offsets = arrays.lengths_to_offsets(sizes)
        sums = (
            np.diff(arrays.lengths_to_offsets(terms.view(np.int64))[offsets])
            for terms in (hashes, arrays.mix64(hashes))
        )
        yield pa.record_batch(
            [chunk["doc_id"], sizes, *sums], names=["doc_id", *_FINGERPRINT_COLUMNS]
        )


def _group_identical_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `n_shingles` and `original`, the smallest id with the same 128-bit set fingerprint."""
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *_FINGERPRINT_COLUMNS])
    fingerprints = materialize(
        map_batches(docs, partial(_compute_fingerprints, similarity), schema),
        "fingerprints",
    )
    representatives = (
        fingerprints.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("original"))
    )
    joined = lookup_join(fingerprints, representatives, _FINGERPRINT_COLUMNS, "left")
    return materialize(
        joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(original, doc_id) AS original"
        ),
        "sets",
    )


def _select_rare_segment_leaders(shared: Postings) -> pa.Table:
    """Return the distinct (`doc_id`, `pool`) pairs for each document's rarest segments.

    Unshared segments are the rarest but are absent from `shared`, so selection skips the most frequent ones.
    """
    ranked = take(
        shared,
        np.lexsort(
            (shared["leader"], -shared["holders"], shared["tag"], shared["doc_id"])
        ),
    )
    is_rare = (
        arrays.concat_ranges(0, arrays.runs(ranked["doc_id"], ranked["tag"])[1])
        >= ranked["tag"] >> BAND_BITS
    )
    assignments = pa.table(
        {"doc_id": ranked["doc_id"][is_rare], "pool": ranked["leader"][is_rare]}
    )
    return assignments.group_by(assignments.column_names, use_threads=False).aggregate(
        []
    )


def _assign_pools(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each representative document, with its `weight`, to the `pool` of each of its rarest segments."""
    total_shingles = shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    assignments = aggregate_shared_postings(
        docs,
        similarity.segments,
        total_shingles,
        _select_rare_segment_leaders,
        "doc_id bigint, pool bigint",
    )
    representatives = shingle_sets.filter("doc_id = original").selectExpr(
        "doc_id", f"n_shingles + {_DOCUMENT_WEIGHT} AS weight"
    )
    return assignments.join(representatives, "doc_id")


def _merge_pools(assignments: DataFrame) -> DataFrame:
    """Merge each pool into its leader document's lowest-id pool, so that fewer copies of each text are shuffled."""
    first_pools = (
        assignments.groupBy("doc_id")
        .agg(F.min("pool").alias("first"))
        .withColumnRenamed("doc_id", "pool")
    )
    joined = lookup_join(assignments, first_pools, ["pool"], "left")
    return joined.selectExpr(
        "doc_id", "coalesce(first, pool) AS pool", "weight"
    ).distinct()


def _count_blocks(
    members: DataFrame, output_col: str, block_weight: int, at_least: int
) -> DataFrame:
    """Return the number of blocks needed for each pool with `at_least` members or more."""
    num_blocks = F.least(
        F.ceil(F.sum("weight") / block_weight), F.ceil(F.count("*") / 2)
    )
    return (
        members.groupBy("pool")
        .agg(F.when(F.count("*") >= at_least, num_blocks).alias(output_col))
        .dropna()
    )


def _block_id(num_blocks_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt_cols), num_blocks_col)


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("probes", "descending"), ("doc_id", "ascending")])
    doc_ids = tile["doc_id"].to_numpy()
    probes = tile["probes"]
    labels = similarity.link(
        tile["text"], None if probes.null_count else int(probes.to_numpy().sum())
    )
    roots = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(roots, labels, doc_ids)
    return pa.table({"a": roots[labels], "b": doc_ids}).filter(roots[labels] != doc_ids)


def _build_edges(
    docs: DataFrame, tile_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the spanning forest edges of each tile (`pool`, `x`, `y`) in `tile_assignments`.

    If `probes` is null, all members of a tile are compared. Otherwise, probe rows are compared with the rest.
    """
    tiles = docs.join(broadcast_if_small(tile_assignments), "doc_id")
    forests = map_groups(
        tiles, ["pool", "x", "y"], partial(_link_tile, similarity), "a bigint, b bigint"
    )
    return materialize(forests, "links")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Large pools are partitioned with two salts to link near-duplicates across blocks."""
    salted = members.withColumn("x", F.expr("explode(sequence(1, least(blocks, 2)))"))
    return salted.select(
        "doc_id",
        "pool",
        "x",
        _block_id("blocks", "x").alias("y"),
        F.expr("boolean(NULL) AS probes"),
    )


def _build_cross_block_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that compare members outside a pool's largest component with every member of the pool."""
    labelled = members.join(components, "doc_id", "left").withColumn(
        "label", F.coalesce("smallest", "doc_id")
    )
    largest = labelled.groupBy("pool").agg(
        F.expr("max(struct(size, label)).label AS largest")
    )
    probe_members = materialize(
        lookup_join(labelled, largest, ["pool"], often_small=True).filter(
            "label != largest"
        ),
        "loose",
    )
    block_counts = _count_blocks(
        probe_members, "loose_blocks", block_weight, at_least=1
    )

    def assign_tiles(df: DataFrame, x: Column, y: Column, is_probe: bool) -> DataFrame:
        with_counts = lookup_join(df, block_counts, ["pool"], often_small=True)
        return with_counts.select(
            "doc_id",
            "pool",
            x.alias("x"),
            y.alias("y"),
            F.lit(is_probe).alias("probes"),
        )

    probe_side = assign_tiles(
        probe_members,
        _block_id("loose_blocks"),
        F.expr("explode(sequence(0, blocks - 1))"),
        True,
    )
    return probe_side.union(
        assign_tiles(
            members,
            F.expr("explode(sequence(0, loose_blocks - 1))"),
            _block_id("blocks"),
            False,
        )
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Every pair of similar documents is connected. A document with null text or no words forms its own component.
    Rows with a null id are dropped, duplicate ids are deduplicated by keeping the greatest text, and other
    columns are ignored.
    """
    docs = select_texts_by_id(docs)
    shingle_sets = _group_identical_sets(docs, similarity)
    assignments = materialize(
        _merge_pools(
            materialize(_assign_pools(docs, shingle_sets, similarity), "pools")
        ),
        "merged-pools",
    )
    members = materialize(
        lookup_join(
            assignments, _count_blocks(assignments, "blocks", block_weight, 2), ["pool"]
        ),
        "members",
    )

    edges = _build_edges(docs, _build_intra_block_tiles(members), similarity)
    components = _find_components(edges)
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        components = materialize(components, "components")
        cross_block_edges = _build_edges(
            docs,
            _build_cross_block_tiles(multi_block_members, components, block_weight),
            similarity,
        )
        components = _find_components(
            cross_block_edges.union(components.select("smallest", "doc_id"))
        )

    labelled = lookup_join(
        shingle_sets,
        components.selectExpr("doc_id AS original", "smallest"),
        ["original"],
        "left",
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, original) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        find_near_duplicate_groups(docs, similarity).filter("doc_id != component_id"),
    )
