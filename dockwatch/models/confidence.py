"""Confidence intervals for station ranks, bootstrapped over the observed days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.daily import count_by_day
from dockwatch.operators.joins import join_summary, spread_out
from dockwatch.operators.ranking import with_rank
from dockwatch.storage.scratch import write_scratch_table

_ROWS_PER_BLOCK = 1_000_000


def bootstrap_rank_confidence(
    runouts: DataFrame, top_k: int = 10, num_resamples: int = 2500, seed: int = 0
) -> DataFrame:
    """Return each station's run-out count (``n``), rank (``place``) and bootstrap rank statistics.

    ``top_chance`` is the probability of ranking in the ``top_k``, with a standard error of at most
    0.01 by default. ``place_p05`` and ``place_p95`` bound the rank's 90% percentile interval.
    """
    counts = write_scratch_table(count_by_day(runouts), "days")
    day_index = F.row_number().over(Window.orderBy("obs_date")) - 1
    calendar = counts.select("obs_date").distinct().withColumn("day", day_index)
    stations = (
        spread_out(join_summary(counts, calendar, ["obs_date"]), "station")
        .groupBy("station")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("day", "n")).alias("days"))
    )
    resampled = _bootstrap_counts(stations, calendar.count(), num_resamples, seed)
    rank_stats = (
        with_rank(resampled, ["resample"])
        .groupBy("station")
        .agg(
            F.avg((F.col("place") <= top_k).cast("int")).alias("top_chance"),
            F.expr(
                "bigint(percentile_disc(0.05) WITHIN GROUP (ORDER BY place)) AS place_p05"
            ),
            F.expr(
                "bigint(percentile_disc(0.95) WITHIN GROUP (ORDER BY place)) AS place_p95"
            ),
        )
    )
    return with_rank(stations.drop("days")).join(rank_stats, "station")


def _bootstrap_counts(
    stations: DataFrame, num_days: int, num_resamples: int, seed: int
) -> DataFrame:
    """Compute ``n`` per station and ``resample``. Tasks share a seed to sample the same days."""

    def resample_batches(batches):
        for batch in filter(len, batches):
            day_indices, counts = (
                field.to_numpy() for field in batch["days"].flatten().flatten()
            )
            sizes = batch["days"].value_lengths().to_numpy()
            offsets, block_size = np.cumsum(sizes) - sizes, max(
                1, _ROWS_PER_BLOCK // len(batch)
            )
            rng = np.random.default_rng(seed)
            for start in range(0, num_resamples, block_size):
                resample_ids = np.arange(start, min(start + block_size, num_resamples))
                day_weights = (
                    rng.multinomial(num_days, np.full(num_days, 1 / num_days))
                    for _ in resample_ids
                )
                totals = [
                    np.add.reduceat(weights[day_indices] * counts, offsets)
                    for weights in day_weights
                ]
                columns = {
                    "resample": resample_ids.repeat(len(batch)),
                    "station": pa.concat_arrays([batch["station"]] * len(resample_ids)),
                    "n": np.concatenate(totals),
                }
                yield pa.record_batch(columns)

    return stations.mapInArrow(
        resample_batches, "resample bigint, station string, n bigint"
    )
