"""Tests comparing the generic operators with brute-force results, using large-data query plans."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from taxiway import analytics
from taxiway.labels import SEVERITY_WEIGHTS
from taxiway.operators.components import with_components
from taxiway.operators.cooccurrence import find_frequent_pairs
from taxiway.operators.frames import create_small_df
from taxiway.operators.joins import skew_join
from taxiway.operators.ordered import BLOCK_COLUMN, OrderedGroups
from taxiway.operators.percentiles import (
    interpolated_percentile,
    population_stddev,
    build_ranked_histogram,
)
from taxiway.operators.reach import find_nearest_source
from taxiway.sources.dataset import read_tables
from tests.compare import assert_rows_equal, get_final_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def dice():
    return random.Random(3)


def test_exact_percentiles(spark, dice):
    groups = {
        "spread": [dice.randint(-5000, 5000) for _ in range(997)],
        "ties": [7] * 400 + [dice.randint(0, 20) for _ in range(100)],
        "single": [-3],
        None: [1, 2, 3, 10],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_small_df(
        spark, [*rows, ("only null", None)], "key string, value bigint"
    )
    percentiles = [0, 50, 90, 99, 100]
    result_df = (
        build_ranked_histogram(df, ["key"], "value", bucket_width=16)
        .groupBy("key")
        .agg(
            population_stddev("value"),
            *(interpolated_percentile("value", p).cast("double") for p in percentiles),
        )
    )
    expected = [
        (key, np.std(data), *np.percentile(data, percentiles))
        for key, data in groups.items()
    ]
    assert_rows_equal(result_df, [*expected, ("only null", *[None] * 6)])


def test_ordered_groups_split_a_hot_key_and_carry_values_across_blocks(spark, dice):
    rows = [
        (dice.choice("hhhhhhabz"), position, dice.randint(-9, 99))
        for position in range(2000)
    ]
    groups = OrderedGroups.of(
        create_small_df(spark, rows, "key string, at int, x int"), "key", ["at"]
    )
    max_block_size = (
        groups.blocks.groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < len(rows) / 5

    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        preceding = []
        for row in group_rows:
            previous = preceding[-1] if preceding else None
            expected.append(
                (*row, previous, sum(preceding) + row[2], max(preceding, default=None))
            )
            preceding.append(row[2])
    windowed_groups = groups.with_previous("x").with_running_sum(total=col("x"))
    result_df = windowed_groups.with_max_before(peak=col("x")).rows
    assert_rows_equal(
        result_df.select("key", "at", "x", "previous.x", "total", "peak"), expected
    )


def test_connected_components_of_chain_star_and_random_graph(spark, dice):
    nodes = dice.sample(range(-1000, 1000), 900) + [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[-1], leaf) for leaf in nodes[300:500]),
        *(dice.choices(nodes[500:-1], k=2) for _ in range(250)),
    ]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = with_components(
        create_small_df(spark, zip(nodes), "id bigint"),
        create_small_df(spark, edges, "a bigint, b bigint"),
    )
    assert_rows_equal(
        result_df,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


@pytest.mark.parametrize("min_count", [1, 3])
def test_frequent_pairs_are_exact_for_small_and_large_itemsets(spark, dice, min_count):
    itemsets = [
        sorted(dice.sample(range(60), dice.choice([0, 1, 2, 4, 5, 8, 13, 30])))
        for _ in range(50)
    ]
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    df = create_small_df(
        spark, enumerate(itemsets), "set_id bigint, items array<bigint>"
    )
    assert_rows_equal(
        find_frequent_pairs(df, min_count, chunk_size=4),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_count],
    )


def test_frequent_pairs_count_huge_itemsets_without_enumerating_all_pairs(spark):
    all_items = list(range(200_000))
    itemsets = enumerate([all_items, all_items, [5, 199_999]])
    df = create_small_df(spark, itemsets, "set_id bigint, items array<bigint>")
    assert_rows_equal(find_frequent_pairs(df, 3), [(5, 199_999, 3)])


def test_nearest_source_matches_breadth_first_search(spark, dice):
    paths = [
        list(range(100, 3000)),
        *(sorted(dice.sample(range(130), 5)) for _ in range(50)),
    ]
    sources = [(0, 9), (0, 4), (3, 4), (7, 2), (100, 5), (9999, 1)]
    edges = [
        (n, pos, *edge)
        for n, path in enumerate(paths)
        for pos, edge in enumerate(pairwise(path))
    ]

    nearest, frontier, depth = {}, sources, 0
    while frontier:
        for node, source in sorted(frontier):
            nearest.setdefault(node, (depth, source))
        frontier = [
            (end, nearest[start][1])
            for _, _, start, end in edges
            if start in nearest and end not in nearest
        ]
        depth += 1
    day_columns = {f"{name}_day": expr(f"`{name}` div 20") for name in ("start", "end")}
    result_df = find_nearest_source(
        create_small_df(
            spark, edges, "line int, position int, start long, end long"
        ).withColumns(day_columns),
        create_small_df(spark, sources, "node long, source long").selectExpr(
            "*", "node div 20 AS day"
        ),
    )
    assert_rows_equal(result_df, [(node, *label) for node, label in nearest.items()])


def test_criticality_matches_pagerank_on_the_explicit_graph(spark, awkward_dir):
    incidents_df, resources_df = read_tables(
        spark, awkward_dir, "incidencias", "recursos"
    )
    resources_df = resources_df.unionByName(
        spark.range(500, 503), allowMissingColumns=True
    )
    nodes = {row.id for row in resources_df.collect()}
    edges = defaultdict(int)
    weighted_degree = dict.fromkeys(nodes, 0)
    for row in {row.id: row for row in incidents_df.collect()}.values():
        affected_ids = {
            item.recurso_id for item in row.afecta_recursos or [] if item
        } & nodes
        for a, b in permutations(affected_ids, 2):
            edges[a, b] += SEVERITY_WEIGHTS.get(row.gravedad, 1)
            weighted_degree[a] += SEVERITY_WEIGHTS.get(row.gravedad, 1)

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not weighted_degree[node])
        inflow = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (a, b), weight in edges.items():
            inflow[b] += scores[a] * weight / weighted_degree[a]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    result_df = analytics.failure_network.compute_resource_pagerank(
        incidents_df, resources_df
    )
    assert_rows_equal(
        result_df, [(node, weighted_degree[node], scores[node]) for node in nodes]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key int, x string"
    )
    right_df = create_small_df(
        spark, [(0, "y"), (2, "z"), (None, "n")], "key int, y string"
    )
    assert_rows_equal(
        skew_join(left_df, right_df, "key", how),
        map(tuple, left_df.join(right_df, "key", how).collect()),
    )


def test_skew_join_splits_skewed_partitions_between_aggregations_unlike_plain_join(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(0, 100_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()

    def is_skew_optimized(joined_df):
        return "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        )

    assert is_skew_optimized(skew_join(df, counts_df, "key"))
    assert not is_skew_optimized(df.join(counts_df, "key"))
