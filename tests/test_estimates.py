"""Test that each estimate is within its documented error bound of the exact result."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from dockwatch.analytics import estimates
from dockwatch.functions.clock import HOUR, POLL_INTERVAL, from_micros
from dockwatch.plans import models
from tests.awkward import write_dataset
from tests.sql_support import query
from tests.support import timestamp_at, make_readings_df, rows_of


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """
        SELECT grain, date_trunc(grain, ts)::DATE, count(DISTINCT station),
               count(DISTINCT (station, time_bucket(INTERVAL 5 MINUTE, ts)))
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM runouts) GROUP BY ALL
        """,
    )
    actual = rows_of(models.approx_empty_intervals(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for actual_row, exact_row in zip(actual, exact):
        assert actual_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    runouts = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("station"),
        from_micros(F.col("id") % 3 * POLL_INTERVAL).alias("observed_at"),
    )
    sketches = estimates.build_daily_sketches(runouts)
    assert len(sketches.first()["intervals"]) < 17_000
    counts = estimates.estimate_distinct_counts(sketches).first()
    assert (counts["stations"], counts["intervals"]) == pytest.approx(
        (200_000, 600_000), rel=0.05
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    delays = query(
        data_dir,
        """
        SELECT collector_id, list_sort(list(epoch_us(received_at) - epoch_us(observed_at)))
        FROM (SELECT DISTINCT * FROM readings WHERE observed_at IS NOT NULL) GROUP BY ALL
        """,
    )
    actual = rows_of(models.approx_delay_quantiles(spark, data_dir))
    for (collector_id, values), row in zip(delays, actual, strict=True):
        size = len(values)
        assert row[:3] == (collector_id, size, sum(value > HOUR for value in values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert bisect.bisect_left(values, estimate) <= (quantile + 0.002) * size + 1
            assert (
                bisect.bisect_right(values, estimate) >= (quantile - 0.002) * size - 1
            )


def _assert_heavy_hitters(actual: list[tuple], exact: dict[tuple, int]) -> None:
    total = sum(exact.values())
    estimated_counts = {row[:2]: row[2] for row in actual}
    assert len(estimated_counts) == len(actual) > 0
    assert {row[3] for row in actual} == {total}
    assert {
        key for key, n in exact.items() if n >= 0.001 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact[key] >= 0.0005 * total
        assert abs(estimate - exact[key]) <= 0.00025 * total


def test_finds_all_heavy_hitter_slots(spark, data_dir):
    exact = query(
        data_dir, "SELECT (station, slot), count(*) FROM runouts GROUP BY ALL"
    )
    _assert_heavy_hitters(
        rows_of(models.approx_heavy_station_slots(spark, data_dir)), dict(exact)
    )


def test_finds_heavy_hitter_slots_when_sketch_capacity_is_exceeded(spark):
    row_id = F.col("id")
    hot_key = F.concat(F.lit("busy:"), F.floor(F.sqrt(row_id / 8)))
    runouts = spark.range(700_000).select(
        F.when(row_id % 5 == 0, hot_key)
        .otherwise(row_id.cast("string"))
        .alias("station"),
        from_micros(F.lit(0)).alias("observed_at"),
    )
    counts = runouts.groupBy("station").count().toArrow().to_pydict()
    exact = {
        (name, "Thursday_0"): n for name, n in zip(counts["station"], counts["count"])
    }
    _assert_heavy_hitters(rows_of(estimates.find_heavy_hitter_slots(runouts)), exact)


def test_sampled_rates_are_within_margin_of_error(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT slot, count(*), avg((bikes = 0)::INTEGER) FROM valid_rows GROUP BY ALL",
    )
    valid_count = sum(row[1] for row in exact)
    exact_rates = {slot: rate for slot, _, rate in exact}
    actual = rows_of(models.sampled_slot_rates(spark, data_dir))
    assert (
        abs(sum(row[1] for row in actual) - 0.1 * valid_count)
        <= 2 * math.sqrt(valid_count) + 1
    )
    for slot, sample_size, rate, margin in actual:
        assert margin == 2.5 / math.sqrt(sample_size)
        assert abs(rate - exact_rates[slot]) <= margin
    assert rows_of(models.sampled_slot_rates(spark, data_dir)) == actual
    assert rows_of(models.sampled_slot_rates(spark, data_dir, seed=1)) != actual


@pytest.mark.parametrize("copies", [10_000, 250_001])
def test_duplicate_readings_are_sampled_independently(spark, copies):
    reading = make_readings_df(spark, [("A", timestamp_at("06:00"), 0)])
    readings = reading.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    sample_size = estimates.estimate_rates_from_sample(readings, 0.3).first()["sampled"]
    assert sample_size == pytest.approx(0.3 * copies, abs=2 * math.sqrt(copies))
    assert (
        estimates.estimate_rates_from_sample(readings, 1).first()["sampled"] == copies
    )


def test_sample_is_independent_of_partitioning(spark, sample_data, tmp_path):
    readings = spark.read.parquet(f"{sample_data}/readings.parquet")
    readings.repartition(3, "bikes").write.parquet(f"{tmp_path}/readings.parquet")
    actual = rows_of(models.sampled_slot_rates(spark, str(tmp_path)))
    assert actual == rows_of(models.sampled_slot_rates(spark, sample_data))


def test_multi_century_delay_keeps_microsecond_precision(spark, tmp_path):
    observed_at = timestamp_at("1601-01-01")
    received_at = timestamp_at("06:00:00.000457")
    reading = (1, "0", "A", 0.0, 0.0, observed_at, 0, 9, 7, received_at)
    actual = models.approx_delay_quantiles(
        spark, write_dataset(tmp_path, {"readings": [reading]})
    )
    assert rows_of(actual) == [
        (7, 1, 1, *[(received_at - observed_at) // observed_at.resolution] * 3)
    ]
