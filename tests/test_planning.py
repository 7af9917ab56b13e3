"""Test rebalancing moves and bootstrap rank confidence against brute-force references."""

import datetime
import itertools
from collections import Counter

import numpy as np
import pytest

from dockwatch.models import confidence, rebalancing
from dockwatch.plans import models
from tests.sql_support import query
from tests.support import timestamp_at, make_readings_df, rows_of

SURPLUSES_SQL = """
    WITH targets AS (
        SELECT station, plan_date, arg_max(bikes, target_id) AS target
        FROM stock_targets WHERE bikes >= 0 GROUP BY ALL
    ),
    evenings AS (
        SELECT station, ts::DATE + 1 AS plan_date, arg_max(bikes, ts) AS stock
        FROM levels GROUP BY ALL
    )
    SELECT plan_date, last(district ORDER BY valid_from, entry_id), station, stock - target
    FROM targets JOIN evenings USING (station, plan_date) JOIN station_register USING (station)
    WHERE valid_from < plan_date AND district IS NOT NULL
      AND abs(longitude) <= 180 AND abs(latitude) <= 90
    GROUP BY ALL
"""


def _assert_feasible(moves: list[tuple], surpluses: list[tuple]) -> None:
    remaining = {row[:3]: row[3] for row in surpluses}
    assert len({move[:4] for move in moves}) == len(moves) > 0
    for day, district, source, destination, bikes, _ in moves:
        remaining[day, district, source] -= bikes
        remaining[day, district, destination] += bikes
        assert (
            bikes > 0
            and remaining[day, district, source]
            >= 0
            >= remaining[day, district, destination]
        )
    surplus_keys, deficit_keys = (
        {key[:2] for key, n in remaining.items() if n * sign > 0} for sign in (1, -1)
    )
    assert not surplus_keys & deficit_keys


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng = np.random.default_rng(seed)
    costs = rng.random((3, 4))
    supply = rng.integers(0, 3, 3)
    demand = rng.integers(0, 3, 4)
    flows = rebalancing.solve_min_cost_flow(costs, supply, demand)
    bike_costs = costs.repeat(supply, axis=0).repeat(demand, axis=1)
    bike_costs = min(bike_costs, bike_costs.T, key=len)
    assignments = itertools.permutations(range(bike_costs.shape[1]), len(bike_costs))
    assert flows.min() >= 0 and flows.sum() == len(bike_costs)
    assert (flows.sum(axis=1) <= supply).all() and (flows.sum(axis=0) <= demand).all()
    min_cost = min(
        bike_costs[range(len(bike_costs)), list(assignment)].sum()
        for assignment in assignments
    )
    assert (flows * costs).sum() == pytest.approx(min_cost)


def test_moves_exhaust_surplus_or_deficit_in_each_district(spark, data_dir):
    _assert_feasible(
        rows_of(models.rebalancing_moves(spark, data_dir)),
        query(data_dir, SURPLUSES_SQL),
    )


def test_partitioned_district_plan_is_near_optimal(spark):
    rng = np.random.default_rng(1)
    day = datetime.date(2017, 5, 1)
    rows = [
        (
            day,
            "D",
            f"s{n}",
            int(rng.choice([-4, -2, -1, 1, 3, 5])),
            (rng.random(2) / 20).tolist(),
        )
        for n in range(400)
    ]
    schema = (
        "plan_date date, district string, station string, surplus bigint, "
        "position struct<longitude: double, latitude: double>"
    )
    stations_df = spark.createDataFrame(rows, schema)
    exact, partitioned = (
        rows_of(rebalancing.plan_moves(stations_df, limit)) for limit in (400, 100)
    )
    _assert_feasible(partitioned, rows)
    min_cost, cost = (
        sum(move[4] * move[5] for move in moves) for moves in (exact, partitioned)
    )
    assert min_cost <= cost * (1 + 1e-9) <= 1.05 * min_cost


def test_rank_confidence_matches_exhaustive_bootstrap(spark):
    counts = np.random.default_rng(2).integers(0, 5, (14, 4))
    rows = [
        (f"s{station:02d}", timestamp_at(f"2017-05-0{day + 1}"), 0)
        for (station, day), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    totals = counts[:, list(itertools.product(range(4), repeat=4))].sum(axis=2)
    resampled_ranks = 1 + (totals[None] > totals[:, None]).sum(axis=1)
    actual = rows_of(
        confidence.bootstrap_rank_confidence(make_readings_df(spark, rows))
    )
    assert [row[:2] for row in actual] == sorted(
        Counter(row[0] for row in rows).items()
    )
    for (_, n, rank, top10_prob, *quantiles), ranks in zip(
        actual, resampled_ranks, strict=True
    ):
        assert rank == 1 + (counts.sum(axis=1) > n).sum()
        assert top10_prob == pytest.approx(np.mean(ranks <= 10), abs=0.05)
        for q, estimate in zip((0.05, 0.95), quantiles):
            assert (
                np.mean(ranks < estimate) - 0.04
                <= q
                <= np.mean(ranks <= estimate) + 0.04
            )
    assert (
        rows_of(
            confidence.bootstrap_rank_confidence(make_readings_df(spark, rows[::-1]))
        )
        == actual
    )
