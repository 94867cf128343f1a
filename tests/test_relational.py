"""Tests comparing the skew-resistant relational operators with naive reference implementations."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    when,
    xxhash64,
)

from tests.comparing import assert_same_rows
from tests.observing import SMALL_PARTITIONS_CONF, largest_task_share
from tillsight.operators.relational.as_of import join_as_of
from tillsight.operators.relational.combining import combine_single_row_frames
from tillsight.operators.relational.components import (
    connected_components,
    build_star_edges,
)
from tillsight.operators.relational.lookup import lookup_join
from tillsight.operators.relational.one_edit import CHUNK_SIZE, one_edit_pairs
from tillsight.operators.relational.ordered import (
    running_totals,
    with_lag_lead,
    with_position,
)
from tillsight.settings import settings


@pytest.fixture
def like_a_cluster(spark, without_broadcasts):
    """Disable shuffle partition coalescing so that small inputs are split into blocks like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("hot_key", [7, -1, None], ids=["matched", "unmatched", "null"])
def test_lookup_join_distributes_hot_key_across_tasks(spark, like_a_cluster, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1001)
    df = spark.range(0, 100_000, numPartitions=32).select(
        key.alias("key"), xxhash64("id").alias("load")
    )
    lookup_df = spark.range(1000).select(
        nullif("id", lit(0)).alias("key"), (col("id") * 2).alias("value")
    )
    # A plain join would reuse the shuffle of an aggregate on the join key, which prevents skew splitting.
    lookup_df = lookup_df.groupBy("key").agg(F.max("value").alias("value"))
    with settings(spark, SMALL_PARTITIONS_CONF):
        result = lookup_join(df, lookup_df, ["key"])
        baseline = df.join(lookup_df, "key", "left")
        assert largest_task_share(baseline) > 0.5
        assert largest_task_share(result) < 0.15
        assert result.columns == baseline.columns
        assert_same_rows(
            result.groupBy("key", "value").count(),
            baseline.groupBy("key", "value").count(),
        )


@pytest.mark.parametrize(
    "given_blocks", [True, False], ids=["given blocks", "range blocks"]
)
def test_running_totals_match_window_sums(spark, like_a_cluster, given_blocks):
    group = when(col("id") % 3 > 0, col("id") % 5)
    df = spark.range(600).select(
        "id", group.alias("group"), (col("id") % 7 - 3).alias("value")
    )
    block = floor(col("id") / 50) if given_blocks else None
    result = running_totals(
        df, {"value": col("value")}, order=["id"], group=["group"], block=block
    )
    group_window = Window.partitionBy("group")
    expected = df.select(
        "*",
        F.sum("value").over(group_window.orderBy("id")),
        F.sum("value").over(group_window),
    )
    assert_same_rows(result, expected)


def test_global_row_numbering_avoids_single_partition(spark, like_a_cluster):
    numbered_df = with_position(spark.range(20_000), order=[desc("id")])
    assert numbered_df.filter(col("position") == 20_000 - col("id")).count() == 20_000
    assert largest_task_share(numbered_df.filter("position > 0")) < 0.6


@pytest.mark.parametrize("window_rows", [1000, 30, 0])
def test_lag_lead_matches_window_functions_for_any_hot_key_threshold(
    spark, like_a_cluster, window_rows
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 20)
    df = spark.range(400).select(
        key.alias("key"), "id", nullif(col("id") % 4, lit(0)).alias("value")
    )
    result = with_lag_lead(
        df, "value", key="key", order=["id"], window_rows=window_rows
    )
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        result.select("id", "position", "previous", "next"),
        df.select(
            "id",
            row_number().over(window),
            lag("value").over(window),
            lead("value").over(window),
        ),
    )


@pytest.mark.parametrize("page_size", [200, 4])
def test_as_of_join_matches_brute_force_search(spark, like_a_cluster, page_size):
    start_times = {
        "busy": [None, *range(0, 120, 2)],
        "late": [50, 60, 70, 80, 90],
        "fixed": [None],
        None: [None],
    }
    versions = [
        (key, start, f"{key}@{start}")
        for key, times in start_times.items()
        for start in times
    ]
    rows = list(product([*start_times, "absent"], [None, *range(-1, 122)]))

    def get_value_as_of(key, time):
        eligible = [
            start
            for start in start_times.get(key, [])
            if start is None or (time is not None and start <= time)
        ]
        return f"{key}@{eligible[-1]}" if eligible and key else None

    result = join_as_of(
        spark.createDataFrame(rows, "key string, time int"),
        spark.createDataFrame(versions, "key string, valid_from int, value string"),
        key="key",
        time="time",
        value="value",
        page_size=page_size,
    )
    assert_same_rows(
        result, [(key, time, get_value_as_of(key, time)) for key, time in rows]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    max_hub_star_edges = [(1999, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(200)
    ]
    edges = [
        edge
        for edge in chain_edges + max_hub_star_edges + random_edges + random_edges[:9]
        if edge[0] != edge[1]
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    result = connected_components(
        spark.createDataFrame([*edges, (9, 9), (9000, 9000)], "node int, neighbour int")
    )
    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


def test_star_edges_connect_each_member_to_group_hub(spark):
    members = spark.range(1000).select(
        "id", when(col("id") < 900, 0).otherwise(col("id")).alias("group")
    )
    edges = build_star_edges(members, node="id", group="group")
    assert_same_rows(
        edges.select("node", "neighbour"), [(node, 0) for node in range(1, 900)]
    )


def test_one_edit_pairs_match_brute_force_comparison(spark):
    rng = random.Random(5)
    alphabet = "a\N{LATIN SMALL LETTER E WITH ACUTE}\N{SHOPPING TROLLEY}"
    texts = {
        "".join(letters)
        for length in range(4)
        for letters in product(alphabet, repeat=length)
    }
    for length in (CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 2 * CHUNK_SIZE, 1500):
        text = "".join(rng.choices(alphabet, k=length))
        for i in (0, CHUNK_SIZE - 2, CHUNK_SIZE - 1, CHUNK_SIZE, length - 1, length):
            head, tail = text[:i], text[i:]
            texts |= {
                text,
                head + "x" + tail,
                head + "y" + tail[1:],
                head + tail[1:],
                head + "xy" + tail,
            }

    for length in range(4, 14):
        text = "".join(rng.choices(alphabet, k=length))
        texts |= {
            text[:i] + char + text[i + skip :]
            for i in range(length + 1)
            for char in ("", "z")
            for skip in (0, 1)
        }

    def is_one_edit_apart(left: str, right: str) -> bool:
        prefix_len = next(
            (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
            min(len(left), len(right)),
        )
        left, right = left[prefix_len:], right[prefix_len:]
        return left[1:] == right[1:] or left[1:] == right or left == right[1:]

    actual = one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string")
    ).collect()
    expected = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert Counter(map(frozenset, actual)) == Counter(map(frozenset, expected))


def test_combine_single_row_frames_returns_one_row_when_an_input_is_empty(spark):
    assert_same_rows(
        combine_single_row_frames(
            spark.range(5, 6).toDF("a"), spark.range(0).toDF("b")
        ),
        [(5, None)],
    )
