"""Helpers for merging a micro-batch into a table exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_label(batch_id: int) -> str:
    """Return the idempotency key that tables use to detect an already committed batch."""
    return f"batch-{batch_id}"


def add_counts(
    stored: DataFrame, batch: DataFrame, counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum the ``counts`` columns of both inputs, grouping by the other columns of ``batch``."""
    key_cols = [name for name in batch.columns if name not in counts]
    combined_df = batch.unionByName(stored.select(*batch.columns))
    return combined_df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in counts]
    )


def newest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``batch_id``."""
    value_struct = F.struct(*[name for name in rows.columns if name not in key])
    latest_df = rows.groupBy(*key).agg(
        F.max_by(value_struct, "batch_id").alias("newest")
    )
    return latest_df.select(*key, "newest.*")
