"""Plain Parquet tables and text folders that any reader can open."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockwatch.operators.portions import repartition_by_range
from dockwatch.storage import filesystem

_BYTE_ORDER_MARK = "\ufeff"
_OPEN_FILES = 32
# In every task, monotonically_increasing_id starts at a multiple of this value.
_IDS_PER_TASK = 2**33


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, for cases where Spark has no per-write option."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write Parquet to a new path, or to an empty folder in ``append`` mode.

    Rows are first rebalanced by partition column to split large partitions and coalesce small ones.
    """
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(path, mode=mode, partitionBy=partition_by)


def write_unshuffled(
    rows: DataFrame, path: str, partition_by: str, mode: str = "errorifexists"
) -> None:
    """Like :func:`write_parquet` without the shuffle, for when each task writes few partitions.

    Each task keeps one writer open per partition instead of first sorting its rows by partition. A
    task that reaches the open file limit falls back to sorting its remaining rows.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_setting(rows.sparkSession, max_writers_key, str(_OPEN_FILES)):
        rows.write.parquet(
            path, mode=mode, partitionBy=partition_by, compression="zstd"
        )


def create_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back, failing if the path already exists."""
    write_parquet(rows, path, partition_by)
    return _read_with_same_schema(rows, path)


def append_missing(
    rows: DataFrame, path: str, key: Sequence[str], partition_by: str
) -> DataFrame:
    """Append the rows whose key is not in their partition yet, and return the whole table.

    Only the affected partitions are scanned. The call is idempotent: a retry, even after a
    failure, adds only the rows that are still missing.
    """
    if filesystem.exists(rows.sparkSession, path):
        partition_filter = in_partitions(
            partition_by, partition_values(rows, partition_by)
        )
        existing = _read_with_same_schema(rows, path).filter(partition_filter)
        _append(rows.join(existing, list(key), "left_anti"), path, partition_by)
    else:
        write_parquet(rows, path, partition_by)
    return _read_with_same_schema(rows, path)


def partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect a partition column's distinct values as strings: one per partition, not per row."""
    return [
        row[0] for row in rows.select(F.col(column).cast("string")).distinct().collect()
    ]


def in_partitions(column: str, values: Iterable[str]) -> Column:
    """Build a predicate that matches the partitions returned by :func:`partition_values`."""
    return F.col(column).cast("string").isin(sorted(values))


def write_text(
    lines: DataFrame, path: str, partition_by: str, order_by: str | None = None
) -> None:
    """Write the ``line`` column as partitioned UTF-8 text that round-trips exactly.

    Each partition is a folder of part files. With ``order_by``, reading the part files in name
    order yields the lines in that order. Otherwise only the rare lines that begin with a byte order
    mark (BOM) are shuffled, into a separate part file.
    """
    if order_by:
        parts = _as_ordered_parts(lines, partition_by, order_by)
    else:
        has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
        without_bom = lines.filter(~has_bom).select(
            partition_by, "line", F.lit(0).alias("place")
        )
        parts = without_bom.union(
            _as_single_files(lines.filter(has_bom), partition_by, "line")
        )
    ordered = parts.sortWithinPartitions(partition_by, "place")
    ordered.drop("place").write.partitionBy(partition_by).mode("append").text(path)


def _as_single_files(lines: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(partition_by).orderBy(order_by))
    line = _escape_leading_bom(F.col("place") == 1)
    return lines.select(partition_by, "line", row_number.alias("place")).withColumn(
        "line", line
    )


def _as_ordered_parts(lines: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Range-partition the lines. A part file starts at each task or output partition boundary."""
    min_or_null = F.when(F.every(F.col(order_by).isNotNull()), F.min(order_by))
    partition_starts = lines.groupBy(partition_by).agg(min_or_null.alias("start"))
    tiebreak_window = Window.partitionBy(partition_by, order_by).orderBy("line")
    numbered = (
        repartition_by_range(lines, partition_by, order_by)
        .withColumn("tie", F.row_number().over(tiebreak_window))
        .withColumn("place", F.monotonically_increasing_id())
        .join(F.broadcast(partition_starts), partition_by, "left")
    )
    is_first_in_task = F.col("place") % _IDS_PER_TASK == 0
    is_first_in_partition = F.col(order_by).eqNullSafe(F.col("start")) & (
        F.col("tie") == 1
    )
    line = _escape_leading_bom(is_first_in_task | is_first_in_partition)
    return numbered.select(partition_by, line.alias("line"), "place")


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a leading BOM on a file's first line, because readers strip the first one."""
    needs_escape = is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK)
    return F.concat(F.when(needs_escape, _BYTE_ORDER_MARK).otherwise(""), "line")


def write_text_folders(
    lines: DataFrame, path: str, name_column: str, order_by: str | None = None
) -> None:
    """Like :func:`write_text`, but strip the ``column=`` prefix from partition folder names."""
    write_text(lines, path, name_column, order_by)
    for folder in filesystem.glob(lines.sparkSession, f"{path}/{name_column}=*"):
        name = filesystem.base_name(folder).removeprefix(f"{name_column}=")
        filesystem.move(lines.sparkSession, folder, f"{path}/{name}")


def _append(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append files to a table through a hidden staging folder unique to this write.

    Spark's append mode would also commit files left behind by a killed job, duplicating the rows
    written by the retry.
    """
    spark = rows.sparkSession
    staging = filesystem.OwnedFolder(spark, f"{path}/_incoming-{uuid.uuid4().hex}")
    write_parquet(rows, f"{staging.path}/rows", partition_by)
    for partition in filesystem.glob(spark, f"{staging.path}/rows/{partition_by}=*"):
        target = f"{path}/{filesystem.base_name(partition)}"
        if not filesystem.exists(spark, target):
            filesystem.move(spark, partition, target)
        for part_file in filesystem.glob(spark, f"{partition}/part-*"):
            filesystem.move(
                spark, part_file, f"{target}/{filesystem.base_name(part_file)}"
            )
    staging.remove()


def _read_with_same_schema(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
