"""Test the operators against brute-force implementations, with and without hot keys."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import skew
from strata.operators.bloom import probe_key_filter, write_key_filter
from strata.operators.components import connected_components
from strata.operators.dedup import latest_per_key, to_rank_struct, unpack_rank_struct
from strata.operators.merge import FROM_SOURCE, IS_UNIQUE, upsert
from strata.operators.multiset import surplus, subtract_distinct
from strata.schemas import KEY, LINEAGE, LONG, PAYLOAD, build_schema
from strata.session import create_local_dataframe
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    as_multiset,
    make_df,
    key_of,
    make_int_row,
    get_latest_records_brute_force,
    records,
    session_with,
    values,
)

INT_ROWS = make_edge_case_tables()["variant_int"]
NAME_AMOUNT_SCHEMA = build_schema("name", amount=LONG)


@pytest.fixture(params=["usual", "hot", "salted"])
def session(request, spark, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    return session_with(
        spark, {} if request.param == "usual" else {skew.HOT_ROWS_SETTING: 4}
    )


@pytest.fixture
def skewed(spark):
    """Return 30,000 INT rows, a third sharing one key, with partition coalescing and auto-broadcast disabled."""
    settings = {
        skew.HOT_ROWS_SETTING: 1_000,
        "spark.sql.shuffle.partitions": 10,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    df = session_with(spark, settings).range(0, 30_000, 1, 10)
    return df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS id",
        "'s' AS muestra",
        "'r' AS resultado",
        "id AS pos",
    )


def largest_partition(rows):
    return max(
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_row_order(spark, partitions):
    df = make_df(
        spark, random.Random(partitions).sample(INT_ROWS, len(INT_ROWS)), schemas.INT
    ).repartition(partitions)
    aggregated_df = df.groupBy(*KEY).agg(
        F.min(to_rank_struct(PAYLOAD + LINEAGE)).alias("best")
    )
    expected = as_multiset(get_latest_records_brute_force(INT_ROWS))
    assert as_multiset(records(latest_per_key(df))) == expected
    assert (
        as_multiset(
            records(aggregated_df.select(*unpack_rank_struct("best", df.columns)))
        )
        == expected
    )


@pytest.mark.parametrize("condition", ["true", "new.fecha_copia > old.fecha_copia"])
def test_upsert_matches_sql_merge(session, condition):
    target_df = make_df(session, INT_ROWS, schemas.INT)
    source_df = make_df(
        session,
        get_latest_records_brute_force(make_edge_case_tables(seed=5)["variant_int"]),
        schemas.INT,
    )
    with duckdb.connect() as conn:
        conn.from_arrow(target_df.toArrow()).create_view("stored")
        conn.from_arrow(source_df.toArrow()).create_view("new")
        conn.execute("CREATE TABLE old AS FROM stored")
        conn.execute(f"""MERGE INTO old USING new USING ({", ".join(KEY)})
            WHEN MATCHED AND {condition} THEN UPDATE WHEN NOT MATCHED THEN INSERT""")
        expected = conn.sql("FROM old").to_arrow_table().to_pylist()

    merged = records(upsert(target_df, source_df, only_if=F.expr(condition)))
    key_counts = Counter(map(key_of, merged))
    assert {key_counts[key_of(row)] for row in merged if row.pop(IS_UNIQUE)} == {1}
    assert (
        as_multiset(row for row in merged if row.pop(FROM_SOURCE)).keys()
        <= as_multiset(records(source_df)).keys()
    )
    assert as_multiset(merged) == as_multiset(expected)


def test_upsert_lets_nulls_and_older_rows_overwrite(spark):
    target = [make_int_row("a", 5)]
    source = [make_int_row("a", 1, qual=None)]
    merged_df = upsert(
        make_df(spark, target, schemas.INT), make_df(spark, source, schemas.INT)
    )
    assert records(merged_df.drop(FROM_SOURCE, IS_UNIQUE)) == source


def test_lookup_joins_and_group_totals(session):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["a"] * 9 + [None] * 5 + list("bcdefgh")), amount)
        for amount in range(60)
    ]
    labels = {"a": 1, None: 2, "b": 3, "z": 4}
    df = create_local_dataframe(session, pairs, NAME_AMOUNT_SCHEMA)
    lookup_df = create_local_dataframe(
        session, labels.items(), build_schema("name", label=LONG)
    )

    joined_df = skew.lookup_join(df, lookup_df, ["name"], "left", null_safe=True)
    assert as_multiset(joined_df.collect()) == Counter(
        (*pair, labels.get(pair[0])) for pair in pairs
    )
    joined_df = skew.lookup_join(df, lookup_df, ["name"])
    assert as_multiset(joined_df.collect()) == Counter(
        (*pair, labels[pair[0]]) for pair in pairs if pair[0] in ("a", "b")
    )
    group_sizes = Counter(name for name, _ in pairs)
    totals_df = skew.with_group_total(df, ["name"], "size", F.count("*"))
    assert as_multiset(totals_df.collect()) == Counter(
        (*pair, group_sizes[pair[0]]) for pair in pairs
    )


def test_set_operations_handle_duplicates_and_are_null_safe(session):
    left = Counter({("a", 1): 23, (None, 1): 2, ("", 1): 1, ("b", None): 1})
    right = Counter({("a", 1): 3, (None, 1): 5, ("c", 1): 1})
    dfs = [
        create_local_dataframe(session, side.elements(), NAME_AMOUNT_SCHEMA)
        for side in (left, right)
    ]
    assert as_multiset(surplus(*dfs).collect()) == left - right
    assert as_multiset(subtract_distinct(*dfs).collect()) == Counter(
        left.keys() - right.keys()
    )


@pytest.mark.parametrize(
    "max_broadcast", [0, skew.MAX_BROADCAST_KEYS], ids=["salted", "broadcast"]
)
def test_hot_key_is_spread_across_partitions(skewed, monkeypatch, max_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    keys_df = skewed.groupBy(*KEY).agg(F.count("*").alias("pos"))
    assert largest_partition(skewed.join(keys_df.drop("pos"), list(KEY))) > 10_000
    results = [
        upsert(skewed, keys_df),
        skew.lookup_join(skewed, keys_df.drop("pos"), KEY),
        skew.with_group_total(skewed, KEY, "size", F.count("*")).filter("size > 0"),
        skew.salted_join(skewed, keys_df.drop("pos"), KEY),
        skew.repeat_rows(keys_df, "pos"),
    ]
    assert max(map(largest_partition, results)) < 5_000


def test_hot_key_detection_uses_absolute_threshold_with_no_key_limit(spark):
    df = session_with(spark, {skew.HOT_ROWS_SETTING: 200}).range(1_000_000)
    df = df.selectExpr("if(id < 240000, id DIV 200, id) AS name")
    hot_keys = skew.find_hot_keys(df, ["name"])
    assert hot_keys.count == 1_200 > skew.MAX_BROADCAST_KEYS
    assert [split_df.count() for split_df in hot_keys.split(df)] == [760_000, 240_000]
    sizes_df = (
        skew.with_group_total(df, ["name"], "size", F.count("*"))
        .groupBy("size")
        .count()
    )
    assert values(sizes_df, "size", "count") == [(1, 760_000), (200, 240_000)]


def test_only_small_tables_get_broadcast_hint(spark, capsys):
    spark = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    for size, is_broadcast in [
        (skew.MAX_BROADCAST_ROWS, True),
        (skew.MAX_BROADCAST_ROWS + 1, False),
    ]:
        spark.range(10).join(skew.broadcast_if_small(spark.range(size)), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = [f"n{i}" for i in rng.sample(range(400), 400)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(199)] + [
        (nodes[200], node) for node in nodes[200:300]
    ]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(60)] * 2
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_local_dataframe(spark, edges, build_schema("a", "b"))
    )
    expected = sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    )
    assert values(components_df, "node", "smallest", "size") == expected


@pytest.mark.parametrize("known", [0, 1, 5_000])
def test_bloom_filter_has_no_false_negatives(spark, tmp_path, known):
    def make_keys(count):
        return spark.range(count).selectExpr(
            "string(id) AS id", "'s' AS muestra", "'r' AS resultado"
        )

    write_key_filter(make_keys(known), str(tmp_path / "filter"))
    positive_ids = {
        int(row.id)
        for row in probe_key_filter(
            make_keys(10_000), str(tmp_path / "filter")
        ).collect()
        if row.maybe_known
    }
    assert positive_ids >= set(range(known))
    assert len(positive_ids) - known <= 0.01 * (10_000 - known)
