"""Batch and streaming readers for folders that receive readings.

A feed file may also be a folder of ``part-*`` files, as produced by distributed writers. If it is
nested under the input folder, its name is used as the ``file_name`` of its lines. Files must be
moved into a watched folder by rename, so that partially written files are never read.
"""

import re
from collections.abc import Iterable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dockwatch.sources.dataset import SCHEMAS
from dockwatch.storage import filesystem
from dockwatch.storage.scratch import write_scratch_table
from dockwatch.storage.tables import empty_dataframe

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{},]")
# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def scan_lines(
    spark: SparkSession, path: str, file_names: Iterable[str] | None = None
) -> DataFrame:
    """Read ``file_name`` and ``line`` from a folder or glob.

    If ``file_names`` is given, only those files are opened and missing ones are skipped. A pattern
    that matches nothing returns no rows; a folder that does not exist raises an error.
    """
    return _scan_with_splits(spark, path, file_names).drop("split")


def scan_numbered_lines(
    spark: SparkSession, path: str, file_names: Iterable[str] | None = None
) -> DataFrame:
    """Like :func:`scan_lines`, but add ``line_id``, the one-based line number within each file.

    File splits are read and counted in parallel, and only the per-split counts are sorted.
    The lines are materialized first, so that a task retry cannot number them differently.
    """
    lines = _scan_with_splits(spark, path, file_names).withColumn(
        "row", F.monotonically_increasing_id()
    )
    lines = write_scratch_table(lines, "lines")
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .select("split", (cumulative_count - F.col("last_row")).alias("shift"))
    )
    numbered = lines.join(write_scratch_table(offsets, "splits"), "split")
    return numbered.selectExpr("row + shift AS line_id", "file_name", "line")


def _scan_with_splits(
    spark: SparkSession, path: str, file_names: Iterable[str] | None
) -> DataFrame:
    pattern = _build_file_glob(path, file_names)
    folder, _, last_segment = pattern.rpartition("/")
    is_unmatched_glob = (
        _GLOB_SYNTAX.search(last_segment)
        and filesystem.exists(spark, folder or ".")
        and not filesystem.has_glob_match(spark, pattern)
    )
    if is_unmatched_glob:
        return empty_dataframe(
            spark, "file_name string, line string, split struct<path: string>"
        )
    return _with_file_metadata(spark.read.text(pattern, recursiveFileLookup=True), path)


def stream_lines(
    spark: SparkSession,
    folder: str,
    file_names: Iterable[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the files that appear in a folder, oldest first.

    ``split`` identifies the file split that a line was read from, and sorts in file order.
    """
    return _with_file_metadata(
        _build_stream_reader(spark, files_per_batch).text(
            _build_file_glob(folder, file_names)
        ),
        folder,
    )


def stream_readings(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that appear in the folder of a ``readings`` table."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["readings"])
        .parquet(folder)
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _build_file_glob(folder: str, file_names: Iterable[str] | None) -> str:
    if file_names is None:
        return folder
    escaped_names = ",".join(
        _GLOB_SYNTAX.sub(r"\\\g<0>", name) for name in sorted(set(file_names))
    )
    return f"{folder.rstrip('/')}/{{{escaped_names}}}"


def _with_file_metadata(lines: DataFrame, pattern: str) -> DataFrame:
    literal_prefix = takewhile(
        lambda segment: not _GLOB_SYNTAX.search(segment), pattern.split("/")
    )
    base_path = filesystem.uri_path(lines.sparkSession, "/".join(literal_prefix) or ".")
    name = F.col("_metadata.file_name")
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    is_nested_part = name.startswith("part-") & ~path.endswith(
        F.concat(F.lit(f"{base_path}/"), name)
    )
    encoded = F.when(is_nested_part, folder).otherwise(name)
    # Spark reports URI-encoded names, where a plus sign is literal and must not decode to a space.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    file_name = F.when(path.contains("%"), decoded).otherwise(encoded)
    split = F.struct(path.alias("path"), F.col("_metadata.file_block_start")).alias(
        "split"
    )
    return lines.select(
        file_name.alias("file_name"), F.col("value").alias("line"), split
    )
