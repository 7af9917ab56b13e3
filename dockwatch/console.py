"""Print results as tab-separated text, one row per line."""

from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import DataFrame

Output = Callable[[str], object]


def _write_tsv(
    header: Iterable[str], rows: Iterable[Iterable[object]], out: Output
) -> None:
    for row in chain([header], rows):
        out("\t".join("" if value is None else str(value) for value in row))


def print_rows(rows: DataFrame, out: Output = print) -> None:
    """Print the column names and then all rows in order, fetching one partition at a time."""
    _write_tsv(rows.columns, rows.toLocalIterator(), out)


def print_ranking(ranking: DataFrame, out: Output = print) -> None:
    """Print the number of ranked stations (0 if empty), followed by the ranking."""
    rows = ranking.select("place", "station", "n", "stations").toLocalIterator()
    first_row = next(rows, None)
    out(str(first_row["stations"] if first_row else 0))
    if first_row:
        _write_tsv(
            ["place", "station", "n"],
            (row[:3] for row in chain([first_row], rows)),
            out,
        )


def print_batch(
    rows: DataFrame, batch_id: int, limit: int = 10, out: Output = print
) -> None:
    """Print a batch header and up to ``limit`` rows, followed by an ellipsis if truncated."""
    preview_rows = rows.take(limit + 1)
    out(f"--- batch {batch_id} ---")
    _write_tsv(rows.columns, preview_rows[:limit], out)
    if len(preview_rows) > limit:
        out("...")
