"""Checkpoint expensive steps so later runs can reuse the results while the inputs are unchanged."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.storage.scratch import scratch_scope, write_and_read_back
from dockwatch.storage.versions import VersionedFolder

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


def load_or_compute(
    compute: Callable[[], DataFrame], inputs: Sequence[DataFrame], path: str
) -> DataFrame:
    """Load the completed checkpoint for these inputs from ``path``, or compute and store it.

    ``inputs`` must list every table that ``compute`` reads, as plain file scans. Checkpoints that
    are incomplete or were built from other files are ignored but not deleted. Scratch space used
    by ``compute`` is released as soon as its result is stored.
    """
    spark = inputs[0].sparkSession
    checkpoints = VersionedFolder(spark, path)
    fingerprint = _fingerprint_inputs(inputs)
    if checkpoint := checkpoints.labelled(fingerprint):
        return spark.read.parquet(f"{checkpoint.path}/rows")
    with scratch_scope(), checkpoints.new_version(fingerprint) as version_path:
        return write_and_read_back(compute(), f"{version_path}/rows")


def _fingerprint_inputs(tables: Sequence[DataFrame]) -> str:
    """Hash the path, size and modification time of files with rows, reading no data columns."""

    def hash_file_metadata(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        return table.select(
            F.xxhash64(*[metadata[name] for name in _FILE_METADATA_FIELDS]).alias(
                "file"
            )
        )

    file_hashes = reduce(DataFrame.union, map(hash_file_metadata, tables)).distinct()
    return str(file_hashes.agg(F.zeroifnull(F.bit_xor("file"))).first()[0])
