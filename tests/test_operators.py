"""Test distributed operators across many partitions against brute-force references."""

import itertools
import math
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.analytics.audits import find_file_overlaps
from dockwatch.functions.clock import MINUTE, from_micros
from dockwatch.operators import components, proximity, similarity
from dockwatch.operators.joins import explode_counts
from dockwatch.operators.proximity import join_within_distance, with_zone
from dockwatch.operators.ranking import ranking_order, with_running_totals
from dockwatch.operators.register import RegisterLookup
from dockwatch.operators.timeline import runs
from tests.support import assert_near_best, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions", "no_broadcasts")


def _expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(299, leaf) for leaf in range(200, 300)]]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(170)]
    result_df = components.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    members = dict(result_df.groupBy("root").agg(F.collect_list("node")).collect())
    expected = [
        sorted(group)
        for group in _expected_components(range(600), edges)
        if len(group) > 1
    ]
    assert sorted(map(sorted, members.values())) == sorted(expected)
    assert all(root in group for root, group in members.items())


def test_running_totals_accumulate_row_by_row_within_large_tie(spark):
    counts = [(f"s{i}", 1 if i % 3 else i) for i in range(1, 900)]
    df = spark.createDataFrame(counts, ["station", "n"])
    result_df = with_running_totals(
        df, {"place": F.lit(1), "sum": F.col("n")}, ranking_order()
    )
    ordered = sorted(counts, key=lambda row: (-row[1], row[0]))
    totals = itertools.accumulate(n for _, n in ordered)
    expected = [
        (rank, row[0], total)
        for rank, (row, total) in enumerate(zip(ordered, totals), 1)
    ]
    assert rows_of(result_df, "place", "station", "sum") == expected


def _random_timeline(rng: random.Random, size: int) -> list[tuple]:
    """Generate a time series starting before 1970 whose nullable value changes occasionally."""
    steps = [rng.choice([1, 5, 5, 10, 11, 60, 130]) * MINUTE for _ in range(size)]
    rows, value = [], 0
    for at_us in itertools.accumulate(steps, initial=-600 * MINUTE):
        value = rng.choice([0, 1, None]) if rng.random() < 0.4 else value
        rows.append(("A", at_us, value))
    return rows


@pytest.mark.parametrize(
    "max_gap, min_length", [(None, 0), (10 * MINUTE, 0), (None, 10 * MINUTE)]
)
def test_runs_merge_across_hour_boundaries(spark, max_gap, min_length):
    rows = _random_timeline(random.Random(2), 1500)
    segments = []
    for _, at_us, value in rows:
        if (
            segments
            and segments[-1][0] == value
            and at_us - segments[-1][1][-1] <= (max_gap or math.inf)
        ):
            segments[-1][1].append(at_us)
        else:
            segments.append((value, [at_us]))
    expected = [
        (times[0], times[-1], value, len(times), next_us, next_us)
        for (value, times), next_us in zip(
            segments, [*[times[0] for _, times in segments[1:]], None]
        )
        if times[-1] - times[0] >= min_length
    ]
    df = spark.createDataFrame(rows, "station string, at_us bigint, level int")
    result_df = runs(
        df,
        F.col("level"),
        opening=F.col("at_us"),
        max_gap_us=max_gap,
        min_length_us=min_length,
    )
    assert (
        rows_of(
            result_df, "start_us", "end_us", "value", "n", "next_us", "next_opening"
        )
        == expected
    )


def test_as_of_lookup_uses_latest_entry_even_if_value_is_null(spark):
    rng = random.Random(3)
    schema = "station string, at_us bigint, value int"
    facts = _random_timeline(rng, 900)
    entries = rng.sample(_random_timeline(rng, 900)[20:], 300)
    expected = [
        (at_us, max([row for row in entries if row[1] <= at_us], default=[None] * 3)[2])
        for _, at_us, _ in facts
    ]
    readings_df = spark.createDataFrame(facts, schema).withColumn(
        "observed_at", from_micros("at_us")
    )
    register_df = spark.createDataFrame(entries, schema).withColumns(
        {"valid_from": from_micros("at_us"), "entry_id": F.col("at_us")}
    )
    result_df = RegisterLookup(register_df, "value").count(
        readings_df.drop("value"), F.col("at_us")
    )
    assert rows_of(result_df, "at_us", "value") == expected


def _distance_metres(a: tuple, b: tuple) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a), np.radians(b)
    cosine = math.sin(lat_a) * math.sin(lat_b)
    cosine += math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
    return 6_371_000 * math.acos(min(cosine, 1.0))


def test_spatial_join_and_zones_handle_pole_and_antimeridian(spark):
    rng = random.Random(4)
    points = [(rng.uniform(-180, 180), rng.uniform(89.98, 90)) for _ in range(60)]
    for longitude, latitude in [(180, 0), (0, 0), (-31.4, 46.1)] * 60:
        wrapped_lon = (longitude + rng.uniform(-0.02, 0.02) + 180) % 360 - 180
        points.append((wrapped_lon, latitude + rng.uniform(-0.02, 0.02)))
    points += points[:5]
    schema = "id int, position struct<longitude: double, latitude: double>"
    points_df = spark.createDataFrame(list(enumerate(points)), schema)
    ids = range(len(points))
    expected_pairs = [
        (a, b)
        for a in ids
        for b in ids
        if _distance_metres(points[a], points[b]) <= 500
    ]

    assert (
        rows_of(join_within_distance(points_df, points_df, 500, on=[]), "a.id", "b.id")
        == expected_pairs
    )
    zones = (
        with_zone(points_df, 500).groupBy("zone").agg(F.collect_list("id")).collect()
    )
    assert {frozenset(members) for _, members in zones} == _expected_components(
        ids, expected_pairs
    )


@pytest.mark.parametrize("apart, zones", [(499, 1), (501, 2)])
def test_zoning_dense_clusters_compares_only_boundary_points(spark, apart, zones):
    easting_expr = f"(id DIV 10000) * ({apart} + 19.8) + id % 100 / 5"
    points_df = spark.range(20_000).selectExpr(
        f"named_struct('longitude', degrees(({easting_expr}) / 6371000),"
        " 'latitude', degrees(id DIV 100 % 100 / 5 / 6371000)) AS position"
    )
    with mock.patch.object(
        proximity, "_cell_links", wraps=proximity._cell_links
    ) as cell_links_spy:
        assert with_zone(points_df, 500).select("zone").distinct().count() == zones
    cell_pairs_df = (
        cell_links_spy.call_args.args[0]
        .groupBy("low", "high")
        .agg(
            F.count("*").alias("sites"),
            F.expr(
                "max(site.position.longitude) - min(site.position.longitude) > 0.004 AS across"
            ),
        )
    )
    assert sum(row.sites for row in cell_pairs_df.filter("across").collect()) < 3000


def test_line_shared_by_all_files_yields_all_overlap_pairs(spark):
    lines_df = spark.range(150).selectExpr(
        "string(id) AS file_name", "';;;;;;' AS line"
    )
    pairs = itertools.combinations(sorted(map(str, range(150))), 2)
    assert rows_of(find_file_overlaps(lines_df)) == [(*pair, 1, 1.0) for pair in pairs]


def _make_vectors_df(spark, vectors: dict[str, np.ndarray]):
    rows = [(name, vector.tolist()) for name, vector in vectors.items()]
    return spark.createDataFrame(rows, "station string, vector array<bigint>")


def test_similarity_search_auto_tunes_on_sparse_profiles(spark):
    rng = np.random.default_rng(5)
    distributions = rng.dirichlet(np.full(168, 0.5), size=6)
    vectors = {
        f"s{i}": rng.multinomial(rng.integers(10, 60), distributions[i % 6])
        for i in range(2000)
    }
    vectors |= {f"twin{i}": vectors["s0"] for i in range(1000)}
    df = _make_vectors_df(spark, vectors)
    result_df = similarity.find_most_similar(
        df, k=3, tolerance=0.05, fanout=16, block_rows=300
    )
    assert_near_best(result_df, vectors)


def test_station_in_sparse_cell_still_gets_k_matches(spark):
    vectors = {f"s{i}": np.eye(9, dtype=int)[i] for i in range(9)}
    result_df = similarity.find_most_similar(
        _make_vectors_df(spark, vectors), k=8, tolerance=0.05
    )
    assert_near_best(result_df, vectors, k=8)


def test_explode_counts_numbers_copies_consecutively_and_splits_skewed_row(spark):
    counts = {"once": 1, "one chunk": 10, "one more": 11, None: 995}
    counts_df = spark.createDataFrame(list(counts.items()), "name string, count long")
    actual = (
        explode_counts(counts_df, chunk=10)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for name, count in counts.items():
        assert sorted(row.copy for row in actual if row.name == name) == list(
            range(1, count + 1)
        )
    assert len({row.task for row in actual if row.name is None}) > 4
