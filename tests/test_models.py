"""Model tests using holdout accuracy, brute-force references and known ground truth."""

import datetime
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.models import demand, forecast, refill, risk, station_types
from dockwatch.operators.readings import runout_readings
from dockwatch.plans import models
from dockwatch.sources.dataset import SCHEMAS, read_table
from tests.awkward import write_dataset
from tests.sql_support import query
from tests.support import assert_near_best, timestamp_at, make_readings_df, rows_of

HOURS_CTE = """
    WITH hours AS (
        SELECT station, date_trunc('hour', ts) AS hour_start, min(bikes) = 0 AS ran_out,
               avg(bikes) AS actual
        FROM valid_rows GROUP BY ALL
    )
"""
TRAINING_END = timestamp_at("2017-04-17")


def _perturb_bikes_from(readings_df, cutoff: str):
    """Replace valid bike counts at or after ``cutoff`` with arbitrary values."""
    should_perturb = (F.col("observed_at") >= F.lit(cutoff).cast("timestamp_ntz")) & (
        F.col("bikes") >= 0
    )
    perturbed_bikes = (F.abs("reading_id") % 3).cast("int")
    return readings_df.withColumn(
        "bikes", F.when(should_perturb, perturbed_bikes).otherwise(F.col("bikes"))
    )


def _risk_examples(data_dir: str) -> list[tuple]:
    return query(
        data_dir,
        f"""{HOURS_CTE} SELECT a.station, a.hour_start, a.ran_out FROM hours a JOIN hours b
            ON a.station = b.station AND a.hour_start = b.hour_start + INTERVAL 1 HOUR""",
    )


def test_risk_scores_every_holdout_example(spark, data_dir):
    scored = rows_of(models.runout_risk_next_hour(spark, data_dir))
    holdout = [row for row in _risk_examples(data_dir) if row[1] >= TRAINING_END]
    assert [row[:3] for row in scored] == holdout
    assert all(0 <= row[3] <= 1 for row in scored)


def test_risk_beats_base_rate_without_data_leakage(spark, sample_data, tmp_path):
    scored = rows_of(models.runout_risk_next_hour(spark, sample_data, str(tmp_path)))
    base_rate = np.mean(
        [row[2] for row in _risk_examples(sample_data) if row[1] < TRAINING_END]
    )
    outcomes, risks = np.array([row[2:] for row in scored]).T
    assert np.mean((risks - outcomes) ** 2) <= 0.45 * np.mean(
        (base_rate - outcomes) ** 2
    )

    cutoff = "2017-04-20 08:00:00"
    perturbed_df = _perturb_bikes_from(
        read_table(spark, sample_data, "readings"), cutoff
    )
    rescored_df = risk.predict(
        risk.build_examples(perturbed_df), f"{tmp_path}/risk_model"
    )
    rescored = {row[:2]: row[3] for row in rows_of(rescored_df)}
    assert all(
        rescored[row[:2]] == row[3] for row in scored if row[1] <= timestamp_at(cutoff)
    )
    assert any(rescored[row[:2]] != row[3] for row in scored)


def test_risk_model_trains_on_history_without_runouts(spark, tmp_path):
    examples_df = risk.build_examples(
        make_readings_df(spark, [("A", timestamp_at(f"0{h}:00"), 5) for h in range(9)])
    )
    risk.train(examples_df, str(tmp_path))
    assert all(
        0 < value < 0.5
        for (value,) in rows_of(risk.predict(examples_df, str(tmp_path)), "risk")
    )


def test_forecast_covers_every_holdout_hour(spark, data_dir):
    expected = query(
        data_dir,
        f"""{HOURS_CTE} SELECT station, hour_start, actual,
            coalesce(avg(past) OVER (PARTITION BY station), avg(past) OVER (), 0)
            FROM (SELECT *, if(hour_start < '2017-04-17', actual, NULL) AS past FROM hours)
            QUALIFY past IS NULL""",
    )
    forecasts = rows_of(models.hourly_bikes_forecast(spark, data_dir))
    assert [row[:2] for row in forecasts] == [row[:2] for row in expected]
    assert np.allclose([row[2:4] for row in forecasts], [row[2:] for row in expected])
    assert all(0 <= row[4] < float("inf") for row in forecasts)


def test_forecast_beats_mean_baseline_without_same_day_leakage(
    spark, sample_data, tmp_path
):
    forecasts = rows_of(models.hourly_bikes_forecast(spark, sample_data, str(tmp_path)))
    actual, baseline, predicted = np.array([row[2:] for row in forecasts]).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()

    readings_df = read_table(spark, sample_data, "readings")
    hourly_df = forecast.compute_hourly_means(
        _perturb_bikes_from(readings_df, "2017-04-20 00:00:00")
    )
    rescored_df = forecast.predict(hourly_df, hourly_df, f"{tmp_path}/forecast_model")
    rescored = {row[:2]: row[4] for row in rows_of(rescored_df)}
    assert all(
        rescored[row[:2]] == row[4]
        for row in forecasts
        if row[1] < timestamp_at("2017-04-21")
    )
    assert any(rescored[row[:2]] != row[4] for row in forecasts)


def test_models_return_defaults_without_training_data(spark, tmp_path):
    times = [timestamp_at(f"0{hour}:00") for hour in range(3)]
    rows = [
        (i, "0", "New", 0.0, 0.0, time, 4, 9, 1, time) for i, time in enumerate(times)
    ]
    data_dir = write_dataset(tmp_path, {"readings": rows})
    assert (
        rows_of(models.runout_risk_next_hour(spark, data_dir), "risk") == [(0.5,)] * 2
    )
    forecasts_df = models.hourly_bikes_forecast(spark, data_dir)
    assert (
        rows_of(forecasts_df, "actual", "baseline", "forecast") == [(4.0, 0.0, 0.0)] * 3
    )


def _count_vectors(data_dir: str, bucket_expr: str, size: int) -> dict[str, np.ndarray]:
    sql = f"SELECT station, list({bucket_expr}) FROM runouts GROUP BY ALL HAVING count(*) >= 10"
    return {
        name: np.bincount(buckets, minlength=size)
        for name, buckets in query(data_dir, sql)
    }


def test_similar_station_matches_are_near_optimal(spark, data_dir):
    vectors = _count_vectors(data_dir, "(isodow(ts) - 1) * 24 + hour(ts)", 168)
    assert_near_best(models.similar_station_profiles(spark, data_dir), vectors)


@pytest.mark.parametrize("stations", [1, 2, 3, 6])
def test_identical_stations_get_up_to_three_matches(spark, stations):
    rows = [(name, timestamp_at("06:00"), 0) for name in "ABCDEF"[:stations]] * 10
    matches = rows_of(
        station_types.find_similar_stations(make_readings_df(spark, rows))
    )
    assert len(matches) == stations * min(stations - 1, 3)
    assert all(
        station != other and cosine == 1.0 for station, _, other, cosine in matches
    )


def test_rare_profiles_still_get_their_own_clusters(spark, tmp_path):
    rows = [(f"s{i}", timestamp_at("06:00"), 0) for i in range(200)] * 10
    rows += [(f"s{i}", timestamp_at(f"0{i}:00"), 0) for i in range(3)]
    clusters_df = station_types.cluster(
        make_readings_df(spark, rows), f"{tmp_path}/profiles"
    )
    assert rows_of(clusters_df.groupBy("cluster_id").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (197,),
    ]


def test_clustering_converges_and_is_deterministic(spark, data_dir, tmp_path):
    counts = _count_vectors(data_dir, "hour(ts)", 24)
    actual = rows_of(models.station_profile_clusters(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in actual] == [
        (name, vector.sum()) for name, vector in counts.items()
    ]
    profiles = np.array([vector / vector.sum() for vector in counts.values()])
    clusters = np.array([row[2] for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose([row[3] for row in actual], distances.min(axis=1))
    stored = rows_of(
        spark.read.parquet(f"{tmp_path}/cluster_profiles"), "cluster_id", "profile"
    )
    assert np.allclose([profile for _, profile in stored], centroids)

    repartitioned_df = runout_readings(
        read_table(spark, data_dir, "readings")
    ).repartition(5)
    reclustered = rows_of(station_types.cluster(repartitioned_df, f"{tmp_path}/again"))
    assert [row[2] for row in reclustered] == list(clusters)


def test_identical_profiles_share_a_cluster_in_small_network(spark, tmp_path):
    rows = [("A", timestamp_at("06:00"), 0), ("C", timestamp_at("18:00"), 0)] * 10 + [
        ("B", timestamp_at("06:30"), 0)
    ] * 30
    clusters_df = station_types.cluster(
        make_readings_df(spark, rows), f"{tmp_path}/profiles"
    )
    assert rows_of(clusters_df) == [
        ("A", 10, 0, 0.0),
        ("B", 30, 0, 0.0),
        ("C", 10, 1, 0.0),
    ]


def test_lost_rentals_match_simulated_unmet_demand(spark):
    rng, rows, unmet_demand = random.Random(3), [], 0
    for station, day in itertools.product("ABCDEF", range(21)):
        bikes = 25
        for step in range(144):
            rows.append(
                (
                    station,
                    timestamp_at("06:00") + datetime.timedelta(day, minutes=5 * step),
                    bikes,
                )
            )
            if rng.random() < (0.5 if step < 72 else 0.2) and step < 143:
                unmet_demand += bikes == 0
                bikes = max(bikes - 1, 0)
            if bikes == 0 and rng.random() < 0.04:
                bikes = 12
    register_df = spark.createDataFrame([], SCHEMAS["station_register"])
    lost_rentals_df = demand.lost_rentals(make_readings_df(spark, rows), register_df)
    assert lost_rentals_df.agg(F.sum("lost_rentals")).first()[0] == pytest.approx(
        unmet_demand, rel=0.1
    )


def _make_draining_readings(station: str, days: range, hour: int = 6) -> list[tuple]:
    """Build two hours of readings per day from ``hour``, draining 12 bikes at one per 5 minutes."""
    return [
        (
            station,
            timestamp_at(f"{hour:02d}:00") + datetime.timedelta(day, 300 * step),
            max(12 - step, 0),
        )
        for day in days
        for step in range(25)
    ]


@pytest.mark.parametrize("stuck_at", [0, 5])
def test_stuck_counter_days_do_not_affect_demand_estimates(spark, stuck_at):
    valid_rows = _make_draining_readings("A", range(7, 14))
    stuck_rows = [
        (station, time, stuck_at)
        for station, time, _ in _make_draining_readings("A", range(3))
    ]
    register_df = spark.createDataFrame([], SCHEMAS["station_register"])
    actual = demand.lost_rentals(
        make_readings_df(spark, stuck_rows + valid_rows), register_df
    ).collect()
    expected = demand.lost_rentals(
        make_readings_df(spark, valid_rows), register_df
    ).collect()
    assert sum(row.frozen_hours for row in actual) == 6
    for column in ("stocked_hours", "empty_hours", "rental_rate", "lost_rentals"):
        assert [row[column] for row in sorted(actual)] == [
            row[column] for row in sorted(expected)
        ]


def test_refill_sets_targets_for_active_stations_and_zero_for_retired(spark):
    capacities = {"Large": 1001, "Vast": 2**31 - 1, "Night": 15, "Retired": 20}
    entries = [
        (1, name, "D", 0.0, 0.0, n, timestamp_at("00:00"), None)
        for name, n in capacities.items()
    ]
    rows = [
        row
        for name in ("Large", "Vast", "Unlisted")
        for row in _make_draining_readings(name, range(9))
    ]
    rows += [
        *_make_draining_readings("Night", range(9), hour=2),
        *_make_draining_readings("Retired", range(2)),
    ]
    rows.append(("Glimpsed", timestamp_at("2017-05-09"), 7))
    register_df = spark.createDataFrame(entries, SCHEMAS["station_register"])
    plan_df = refill.recommend_target_levels(
        make_readings_df(spark, rows), register_df
    ).where("weekday = 'Friday'")
    assert rows_of(
        plan_df, "station", "status", "capacity", "usual_bikes", "target_bikes"
    ) == [
        ("Glimpsed", "unmeasured", 20, 7, 7),
        ("Large", "planned", 1001, 12, 12),
        ("Night", "planned", 15, 12, 12),
        ("Retired", "retired", 20, 0, 0),
        ("Unlisted", "planned", 20, 12, 12),
        ("Vast", "planned", 2**31 - 1, 12, 12),
    ]


def _count_unmet_demand(balances: list[int], bikes: int, capacity: int) -> int:
    unmet_demand = 0
    for previous, current in zip([0, *balances], balances):
        unclamped = bikes + current - previous
        bikes = min(max(unclamped, 0), capacity)
        unmet_demand += abs(unclamped - bikes)
    return unmet_demand


@pytest.mark.parametrize("fleet", [3, 8, 99])
def test_fleet_allocation_matches_brute_force_optimum(spark, fleet):
    rng = random.Random(fleet)
    capacities = {"A": 4, "B": 6, "C": 5}
    mondays = [datetime.date(2017, 5, day) for day in (1, 8, 15, 22)]
    station_days = [
        (
            name,
            day,
            capacity,
            2,
            list(itertools.accumulate(rng.randint(-3, 3) for _ in range(6))),
        )
        for name, capacity in capacities.items()
        for day in mondays
    ]

    def compute_cost(allocation):
        stock = dict(zip(capacities, allocation))
        return sum(
            _count_unmet_demand(balances, stock[name], capacity)
            for name, _, capacity, _, balances in station_days
        )

    schema = "station string, day date, capacity int, bikes int, balances array<bigint>"
    plan_df = refill.allocate_fleet(spark.createDataFrame(station_days, schema), fleet)
    monday_rows = rows_of(
        plan_df.where("weekday = 'Monday'"), "station", "target_bikes", "riders_saved"
    )
    targets = [row[1] for row in monday_rows]
    allocations = itertools.product(
        *[range(capacity + 1) for capacity in capacities.values()]
    )
    assert sum(targets) == min(fleet, 15)
    assert compute_cost(targets) == min(
        compute_cost(other) for other in allocations if sum(other) == sum(targets)
    )
    assert sum(row[2] for row in monday_rows) == pytest.approx(
        (compute_cost([2, 2, 2]) - compute_cost(targets)) / 4
    )


def test_targets_preserve_fleet_size_for_each_weekday(spark, data_dir):
    plan_pdf = models.refill_target_levels(spark, data_dir).toArrow().to_pandas()
    assert plan_pdf["target_bikes"].between(0, plan_pdf["capacity"]).all()
    assert (plan_pdf.groupby("station").size() == 7).all()
    totals = plan_pdf.groupby("weekday")[
        ["usual_bikes", "target_bikes", "riders_saved"]
    ].sum()
    assert len(totals) == 7
    assert (totals["target_bikes"] == totals["usual_bikes"]).all()
    assert (totals["riders_saved"] > 0).all()
