"""Helpers that build small inputs and compare results."""

import datetime
import itertools
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockwatch.sources.dataset import SCHEMAS
from dockwatch.storage import filesystem


def timestamp_at(text: str) -> datetime.datetime:
    """Parse a wall-clock timestamp. The date defaults to Monday, 1 May 2017."""
    return datetime.datetime.fromisoformat(
        text if "-" in text else f"2017-05-01 {text}"
    )


def line(station: str, time: str = "01-05-2017 06:00:00", bikes: object = 0) -> str:
    """Build a feed line for an in-service station."""
    return f"0;{station};-8.5;51.9;{time};{bikes};9"


def make_lines_df(
    spark: SparkSession, lines: list[str], file_name: str = "a.csv", first_id: int = 1
):
    """Build a feed archive DataFrame from raw lines."""
    rows = [(line_id, file_name, text) for line_id, text in enumerate(lines, first_id)]
    return spark.createDataFrame(rows, SCHEMAS["feed_lines"])


def make_readings_df(
    spark: SparkSession, rows: list[tuple], first_id: int = 1
) -> DataFrame:
    """Build in-service, 20-dock readings from ``(station, time, bikes)``, with sequential IDs."""
    readings = [
        (reading_id, "0", station, 0.0, 0.0, time, bikes, 20 - bikes, 1, time)
        for reading_id, (station, time, bikes) in enumerate(rows, first_id)
    ]
    return spark.createDataFrame(readings, SCHEMAS["readings"])


def deliver(folder: Path, file_name: str, lines: list[str], ending: str = "\n") -> None:
    """Write a feed file by atomic rename, with a later mtime than previously delivered files."""
    folder.mkdir(exist_ok=True)
    temp_path = folder / f".{file_name}"
    temp_path.write_bytes("".join(text + ending for text in lines).encode())
    mtime = 1_500_000_000 + len(list(folder.iterdir()))
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(folder / file_name)


@contextmanager
def crash_before_completion(after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes, then inject and expect a crash between a data write and its marker."""
    write_marker = filesystem.make_empty_file
    write_counter = itertools.count()

    def write_marker_or_fail(spark: SparkSession, path: str) -> None:
        if next(write_counter) >= after:
            raise OSError("staged crash")
        write_marker(spark, path)

    with mock.patch.object(filesystem, "make_empty_file", write_marker_or_fail):
        with pytest.raises(Exception, match="staged crash"):
            yield


def in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sorted(in_order(df, *columns), key=sort_key)


def sort_key(row: tuple) -> list:
    """Return a null-safe sort key that ignores floats, which may be inexact."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_values
    ]


def assert_near_best(
    matches: DataFrame, vectors: dict[str, np.ndarray], k: int = 3
) -> None:
    """Assert that scores match brute-force cosine similarity and the top k are near-optimal."""
    index = {name: position for position, name in enumerate(vectors)}
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    rows, near_optimal_count = rows_of(matches), 0
    assert [row[:2] for row in rows] == sorted(
        itertools.product(vectors, range(1, k + 1))
    )
    for station, group in itertools.groupby(rows, lambda row: row[0]):
        *_, neighbours, scores = zip(*group)
        exact_scores = similarities[index[station]]
        assert len(set(neighbours)) == k and list(scores) == sorted(
            scores, reverse=True
        )
        assert np.allclose(
            scores, exact_scores[[index[neighbour] for neighbour in neighbours]]
        )
        near_optimal_count += (
            np.mean(scores) >= np.sort(exact_scores)[-k:].mean() - 0.05
        )
    assert near_optimal_count >= 0.9 * len(vectors)
