"""Small edge-case corpora and reference implementations for testing the corpus operators."""

import itertools
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.tasks import arrow_schema

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÉCOLE École école no-break em",
    "nul\x00byte \U0001f6b2 bike",
    "w" * 5000,
    "w" * 4999 + "v",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row node size score found carried content lot identity digest label threshold count twin "
    "shard spans subtree embedding_2 a.b"
).split()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions, padding short rows with nulls."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema)).coalesce(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Build (id, text) rows, adding edge cases, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without any id"),
    ]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def min_component_ids(ids: list, has_edge) -> list:
    """Return the minimum ID in each row's connected component. ``has_edge`` takes row indices."""
    components = {i: {i} for i in range(len(ids))}
    for a, b in itertools.combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        min({ids[i] for i in members} - {None}, default=None)
        for members in components.values()
    ]
