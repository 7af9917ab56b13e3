"""Default parameters for the standard jobs."""

import datetime

from pyspark.sql import SparkSession

from dockwatch.storage.scratch import scratch_folder

HUB_STATION = "Quillmaker's Park"
SELECTED_FILES = tuple(f"readings_201705{day:02d}.csv" for day in (1, 2, 3, 4, 5, 7))
HISTORY_START = datetime.date(2017, 3, 20)
FIRST_LOAD_END = datetime.datetime(2017, 4, 10, 12)
TRAINING_END = datetime.date(2017, 4, 17)


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return a table's path under ``output``, defaulting to the application's scratch space."""
    return f"{output or scratch_folder(spark, 'output').path}/{name}"
