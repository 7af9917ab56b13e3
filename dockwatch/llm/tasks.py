"""Helpers for running Arrow kernels on text chunks or groups and broadcasting values to tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockwatch.llm.arrays import run_offsets

# Small enough that a kernel's temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

Columns = Mapping[str, object]


def text_bytes(column: str = "text") -> Column:
    """Cast a column to UTF-8 bytes aliased as ``text``, treating nulls as empty strings."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        offsets = run_offsets(cumulative_bytes // chunk_bytes)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a kernel to chunks with a binary ``text`` column. It may return any number of rows."""
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        for chunk in iter_text_chunks(batches):
            yield pa.RecordBatch.from_pydict(kernel(chunk), output_schema)

    return df.mapInArrow(process_partition, schema)


def make_text_udf(kernel: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap a kernel that returns one row per text as a struct-valued Arrow UDF.

    The kernel receives the texts as a list of bytes, and any other arguments as Arrow columns.
    """
    output_schema = arrow_schema(schema)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            pa.RecordBatch.from_pydict(
                kernel(chunk[0].to_pylist(), *chunk.columns[1:]), output_schema
            )
            for chunk in iter_text_chunks([batch])
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so filtering on a result field does not evaluate it twice.
    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply a kernel to batches of complete groups, passing each batch and its group offsets.

    Avoids the per-group overhead of ``applyInArrow``. The caller must limit group sizes.
    """
    output_schema = arrow_schema(schema)

    def process_partition(batches):
        for batch in _rebatch_by_group(batches, key):
            offsets = run_offsets(batch[key].to_numpy())
            yield pa.RecordBatch.from_pydict(kernel(batch, offsets), output_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where its class cannot be imported."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
