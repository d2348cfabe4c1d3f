"""Test graph operators and graph reports against single-machine reference implementations."""

import heapq
import random
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from farelake import reports
from farelake.operators import communities, iteration
from farelake.operators.communities import find_communities
from farelake.operators.components import label_connected_components
from farelake.operators.graphs import page_rank, shortest_paths
from farelake.schema import DROPOFF_TIME, PICKUP_TIME
from farelake.sources.scratch import measured_checkpoint
from farelake.sources.tables import read_table
from tests.support import assert_same_rows, values

EDGES_SCHEMA = "source long, target long, weight long"


def round_point(point, decimals):
    step = Decimal(10) ** -decimals
    return tuple(
        float(Decimal(str(value)).quantize(step, ROUND_HALF_UP)) for value in point
    )


def read_routes(spark, tables_dir, decimals=2):
    """Yield the pickup cell, dropoff cell and duration in seconds for each trip."""
    for row in read_table(spark, tables_dir, "stored_trips").collect():
        start, end = (
            row[name].replace(microsecond=0) for name in (PICKUP_TIME, DROPOFF_TIME)
        )
        yield (
            round_point((row.pickup_latitude, row.pickup_longitude), decimals),
            round_point((row.dropoff_latitude, row.dropoff_longitude), decimals),
            int((end - start).total_seconds()),
        )


def reference_page_rank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def flood_fill(cells):
    region_by_cell = {}
    for seed_cell in sorted(cells):
        stack = [seed_cell]
        while stack:
            row, column = cell = stack.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = seed_cell
                stack += product(range(row - 1, row + 2), range(column - 1, column + 2))
    return region_by_cell


def modularity(edges, get_community):
    degrees = Counter(get_community(node) for edge in edges for node in edge)
    internal_edges = sum(
        get_community(source) == get_community(target) for source, target in edges
    )
    return internal_edges / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degrees.values()
    )


def test_region_pagerank_matches_reference(spark, small_tables):
    weights = Counter(
        (source, target) for source, target, _ in read_routes(spark, small_tables)
    )
    expected = [
        (*cell, score) for cell, score in reference_page_rank(weights, 20).items()
    ]
    assert_same_rows(reports.region_flow_rank(spark, small_tables).collect(), expected)


def test_pagerank_without_dangling_nodes(spark):
    weights = {(1, 1): 3, (1, 2): 1, (2, 1): 1, (3, 2): 5}
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
    )
    assert_same_rows(
        page_rank(edges, 3).collect(), reference_page_rank(weights, 3).items()
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_travel_times_match_dijkstra(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    durations = defaultdict(lambda: defaultdict(list))
    pickup_counts = Counter()
    for source, target, seconds in read_routes(spark, tables_dir):
        durations[source][target].append(seconds)
        pickup_counts[source] += 1
    settled = {}
    heap = [(0, 0, min(pickup_counts, key=lambda cell: (-pickup_counts[cell], cell)))]
    while heap:
        cost, hops, cell = heapq.heappop(heap)
        if cell not in settled:
            settled[cell] = (*cell, cost, hops)
            for target, seconds in durations[cell].items():
                if len(seconds) >= 2:
                    heapq.heappush(
                        heap, (cost + statistics.median_high(seconds), hops + 1, target)
                    )
    assert values(reports.travel_time_from_hub(spark, tables_dir)) == sorted(
        settled.values()
    )


def test_shortest_paths_break_cost_ties_by_hop_count(spark):
    chain = [(node, node + 1, 1) for node in range(8)]
    edges = spark.createDataFrame(
        [*chain, (0, 8, 99), (0, 2, 2), (3, 0, 0), (20, 0, 1)], EDGES_SCHEMA
    )
    paths = shortest_paths(
        edges.withColumnRenamed("weight", "cost"), spark.range(1).toDF("node")
    )
    shortcut_paths = [(node, node, node - 1) for node in range(2, 9)]
    assert values(paths) == [(0, 0, 0), (1, 1, 1), *shortcut_paths]


def test_connected_components_match_flood_fill_across_tiles(spark):
    rng = random.Random(7)
    cells = {cell for cell in product(range(-20, 20), repeat=2) if rng.random() < 0.38}
    cells |= {(30, column) for column in range(-100, 100)} | {(-90, 90)}
    cells_df = spark.createDataFrame(sorted(cells), "row long, column long")
    expected = sorted((*cell, *region) for cell, region in flood_fill(cells).items())
    assert values(label_connected_components(cells_df, tile_growth=6)) == expected


def test_hotspots_group_adjacent_cells_with_above_average_pickups(spark, medium_tables):
    pickup_cells = (
        source for source, _, _ in read_routes(spark, medium_tables, decimals=3)
    )
    pickup_counts = Counter(
        (round(lat * 1000), round(lon * 1000)) for lat, lon in pickup_cells
    )
    mean = pickup_counts.total() / len(pickup_counts)
    region_by_cell = flood_fill(
        {cell for cell, count in pickup_counts.items() if count > mean}
    )
    sizes = Counter(region_by_cell.values())
    trips = Counter()
    for cell, region in region_by_cell.items():
        trips[region] += pickup_counts[cell]
    expected = [
        (
            y / 1000,
            x / 1000,
            pickup_counts[y, x],
            region[0] / 1000,
            region[1] / 1000,
            sizes[region],
            trips[region],
        )
        for (y, x), region in region_by_cell.items()
    ]
    assert values(reports.hotspot_regions(spark, medium_tables)) == sorted(expected)


def test_communities_exceed_coarse_grid_modularity_and_are_deterministic(
    spark, small_tables
):
    edges = [
        (source, target)
        for source, target, _ in read_routes(spark, small_tables)
        if source != target
    ]
    actual = values(reports.flow_communities(spark, small_tables))
    assert {row[:2]: row[2] for row in actual} == Counter(
        cell for edge in edges for cell in edge
    )
    community_by_cell = {row[:2]: row[3] for row in actual}
    grid_modularity = modularity(edges, lambda cell: round_point(cell, 1))
    assert modularity(edges, community_by_cell.get) > max(grid_modularity, 0) + 0.05
    assert values(reports.flow_communities(spark, small_tables)) == actual


@pytest.mark.parametrize(
    "name", ["flow_communities", "region_flow_rank", "travel_time_from_hub"]
)
def test_graph_reports_are_independent_of_partition_count(
    spark, odd_tables, monkeypatch, name
):
    report = getattr(reports, name)
    single_partition_rows = values(report(spark, odd_tables))
    monkeypatch.setattr(iteration, "LINKS_PER_TASK", 4)
    assert_same_rows(values(report(spark, odd_tables)), single_partition_rows)


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [list(range(start, start + 6)) for start in (0, 10, 20)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)]
    edges = spark.createDataFrame([*edges, (0, 10, 1), (10, 20, 1)], EDGES_SCHEMA)
    members = defaultdict(list)
    for node, community in values(
        find_communities(edges, F.col("node")), "node", "community"
    ):
        members[community].append(node)
    assert sorted(members.values()) == cliques


def test_single_community_is_returned_when_splitting_lowers_modularity(spark):
    communities_df = find_communities(
        spark.createDataFrame([(1, 2, 4)], EDGES_SCHEMA), F.col("node")
    )
    assert len(set(values(communities_df, "community"))) == 1


def test_plan_size_estimates_stay_bounded_across_iterations(
    spark, small_tables, monkeypatch, capsys
):
    def checkpoint_and_explain(df, **metric_exprs):
        checkpointed_df, metrics = measured_checkpoint(df, **metric_exprs)
        checkpointed_df.explain("cost")
        return checkpointed_df, metrics

    monkeypatch.setattr(communities, "measured_checkpoint", checkpoint_and_explain)
    reports.flow_communities(spark, small_tables)
    plans = capsys.readouterr().out
    assert plans.count("Statistics") >= 10
    assert all(
        int(exponent) < 500
        for exponent in re.findall(r"sizeInBytes=[0-9.]+E\+(\d+)", plans)
    )
