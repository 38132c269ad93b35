"""Tests for the generic operators: row numbering, chain aggregation, connected components and the radius join."""

import random
from itertools import product
from operator import add
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, zeroifnull

from roadtally.cluster import broadcast_if_small, get_shared_dir
from roadtally.operators.graphs import (
    find_connected_components,
    aggregate_chains,
    take_later,
)
from roadtally.operators.ordering import (
    running_min,
    running_sum,
    with_previous_row,
    with_running_aggregates,
    with_row_numbers,
)
from roadtally.operators.proximity import radius_join
from tests.helpers import assert_same_rows, checkpoints, estimate_bits, explain_plan


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs still span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_row_numbers_are_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(1000).selectExpr(
        "id * 7919 % 1000 AS value", "value div 900 AS hot"
    )
    numbered = with_row_numbers(df, ["hot", "value"], "number", after=2**40)
    assert numbered.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered.select("value", "number"), [(i, 2**40 + i + 1) for i in range(1000)]
    )


def test_previous_row_matches_lag_across_chunks(uncoalesced):
    df = uncoalesced.range(200).selectExpr("id", "nullif(least(id % 5, 2), 0) AS key")
    assert_same_rows(
        with_previous_row(df, ["key"], ["id"], "before", chunk_rows=7).select(
            "id", "before.id"
        ),
        df.select("id", lag("id").over(Window.partitionBy("key").orderBy("id"))),
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_window_functions(spark, backwards):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS key", "id div 16 AS chunk", "nullif(hash(id) % 50, 0) AS value"
    )
    aggregates = {
        "total": running_sum(col("value")),
        "least": running_min(col("value")),
    }
    window = Window.partitionBy("key").orderBy(desc("id") if backwards else "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], "chunk", ["id"], aggregates, backwards
        ).select("id", "total", "least"),
        df.select(
            "id",
            zeroifnull(F.sum("value").over(preceding_window)),
            F.min("value").over(preceding_window),
        ),
    )


def test_aggregates_long_and_merging_chains_to_terminal_node(spark):
    edges = [(0, i, i + 1) for i in range(40)] + [(0, 100, 20), (1, 20, None)]
    nodes = spark.createDataFrame(edges, "key int, node int, next int").selectExpr(
        "*", "1 AS length", "node AS end"
    )
    aggregated = aggregate_chains(
        nodes, ["key"], {"length": add, "end": take_later}
    ).select("key", "node", "length", "end")
    assert_same_rows(
        aggregated,
        [*((0, i, 40 - i, 39) for i in range(40)), (0, 100, 21, 39), (1, 20, 1, 20)],
    )


def test_finds_connected_components_of_shuffled_paths(spark):
    nodes = random.Random(1).sample(range(90), 90)
    paths = [nodes[:60], nodes[60:]]
    edges = [
        (0, max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])
    ] + [(1, nodes[0] + 1, 0)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "key int, high int, low int"), ["key"]
    )
    expected = [
        (0, node, min(path)) for path in paths for node in path if node != min(path)
    ] + [(1, nodes[0] + 1, 0)]
    assert_same_rows(roots.select("key", "node", "root"), expected)


def test_size_estimates_stay_bounded_across_iterations(spark):
    with checkpoints(spark) as checkpointed_dfs:
        roots = find_connected_components(
            spark.range(40).selectExpr("id + 1 AS high", "id AS low"), []
        )
    assert_same_rows(roots.select("node", "root"), [(node, 0) for node in range(1, 41)])
    assert max(map(estimate_bits, checkpointed_dfs)) < 256


def test_partition_count_stays_bounded_across_iterations(uncoalesced):
    nodes = uncoalesced.range(8).selectExpr(
        "id AS node", "id + 1 AS next", "1 AS length"
    )
    aggregated = aggregate_chains(nodes, [], {"length": add})
    assert_same_rows(
        aggregated.select("node", "length"), [(node, 8 - node) for node in range(8)]
    )
    assert (
        aggregated.rdd.getNumPartitions() <= uncoalesced.sparkContext.defaultParallelism
    )


def test_radius_join_matches_brute_force(spark):
    points = [(0, x, y) for x, y in product(range(-12, 13, 3), range(-12, 13, 4))]
    points_df = spark.createDataFrame(points, "key int, cx int, cy int")
    pairs = radius_join(
        points_df, points_df.toDF("key", "to_cx", "to_cy"), ["key"], 5
    ).select("cx", "cy", "to_cx", "to_cy")
    expected = [
        (x, y, u, v)
        for (_, x, y), (_, u, v) in product(points, points)
        if (x - u) ** 2 + (y - v) ** 2 < 25
    ]
    assert_same_rows(pairs, expected)


def test_broadcasts_only_within_row_limit(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(100)
    assert "BroadcastHashJoin" in explain_plan(
        large_df.join(broadcast_if_small(small_df, max_rows=100), "id")
    )
    assert "BroadcastHashJoin" not in explain_plan(
        large_df.join(broadcast_if_small(small_df, max_rows=99), "id")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
