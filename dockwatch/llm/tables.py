"""Helpers for corpus tables, text join keys and labels."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.tasks import arrow_schema

# Join key made of two content hashes, so derived data can be shuffled without the text itself.
TEXT_KEY = ["digest", "checksum"]
TEXT_KEY_FIELDS = "digest long, checksum int"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_broadcast_table(
    spark: SparkSession, columns: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory columns, with a broadcast hint to avoid join shuffles."""
    return F.broadcast(spark.createDataFrame(pa.table(columns, arrow_schema(schema))))


def with_text_key(df: DataFrame, text_col: Column | str = "text") -> DataFrame:
    """Add the ``TEXT_KEY`` hash columns. Identical texts get the same key."""
    return df.withColumns(
        {"digest": F.xxhash64(text_col), "checksum": F.hash(text_col)}
    )


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
        .drop("highest")
    )
