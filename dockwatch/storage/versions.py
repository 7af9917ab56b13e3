"""Versioned Parquet storage with atomic, copy-on-write updates.

Overwriting a Parquet folder in place deletes the old rows before the new ones are committed, so a
crash in between loses both. Here every write goes to a new ``version=N`` folder, which becomes
visible only once its commit marker exists. A path supports concurrent readers but a single writer.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockwatch.storage import filesystem
from dockwatch.storage.scratch import staged
from dockwatch.storage.tables import (
    in_partitions,
    empty_dataframe,
    partition_values,
    write_parquet,
    write_unshuffled,
)

_COMMIT_MARKER = "_COMPLETE."
_CHANGES = "changes"
# Retain superseded data for this many versions so that in-flight reads can finish.
GRACE_VERSIONS = 8


@dataclass(frozen=True)
class Version:
    """Metadata for a committed write: its version number, path, label and data entries."""

    number: int
    path: str
    label: str
    entries: tuple[str, ...]


class VersionedFolder:
    """A folder whose latest committed version supersedes the earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._complete: list[Version] = []
        self._highest = 0
        self._own: dict[int, filesystem.OwnedFolder] = {}

    def versions(self) -> list[Version]:
        """Return committed versions, oldest first. The latest writer reuses its cached listing."""
        if not self._own or filesystem.exists(
            self.spark, self._folder(self._highest + 1)
        ):
            folders = filesystem.glob(self.spark, f"{self.path}/version=*")
            numbers = sorted(int(folder.rpartition("=")[2]) for folder in folders)
            self._complete = list(filter(None, map(self._describe, numbers)))
            self._highest = max(numbers, default=0)
        return list(self._complete)

    def labelled(self, label: str) -> Version | None:
        """Return the committed version with the given label, or None."""
        return next(
            (version for version in self.versions() if version.label == label), None
        )

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return versions[-1].path

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[str]:
        """Yield the path of a new, empty version folder and commit it if the block succeeds."""
        self.versions()
        number = self._highest = self._highest + 1
        folder = filesystem.OwnedFolder(
            self.spark, self._folder(number), temporary=False
        )
        self._own[number] = folder
        yield folder.path
        filesystem.make_empty_file(
            self.spark, f"{folder.path}/{_COMMIT_MARKER}{quote(label, safe='')}"
        )
        self._complete.append(self._describe(number))

    def superseded(self) -> list[str]:
        """Return the paths of superseded data, for a retention job to delete.

        Commit markers are excluded because they record which changes have been merged.
        """
        versions = self.versions()
        all_paths = {
            f"{version.path}/{name}" for version in versions for name in version.entries
        }
        return sorted(all_paths - self._in_use(versions))

    def _in_use(self, versions: list[Version]) -> set[str]:
        return {
            f"{latest.path}/{name}"
            for latest in versions[-1:]
            for name in latest.entries
        }

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def _describe(self, number: int) -> Version | None:
        folder = self._folder(number)
        names = tuple(
            map(filesystem.base_name, filesystem.glob(self.spark, f"{folder}/*"))
        )
        marker = next((name for name in names if name.startswith(_COMMIT_MARKER)), None)
        entries = tuple(name for name in names if not name.startswith("_"))
        return marker and Version(
            number, folder, unquote(marker.removeprefix(_COMMIT_MARKER)), entries
        )


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new version under ``path`` and return a DataFrame that reads it back."""
    with VersionedFolder(df.sparkSession, path).new_version() as version_path:
        write_parquet(df, version_path, partition_by, mode="append")
    return (
        df.sparkSession.read.schema(df.schema).parquet(version_path).select(*df.columns)
    )


class VersionedTable(VersionedFolder):
    """A Parquet table that reads each partition from the latest version containing it.

    The partition column must be a non-null date or integer. In an unpartitioned table, every
    version replaces the whole table. With ``prune``, intended for streaming, an instance deletes
    data it wrote once that has been superseded for ``GRACE_VERSIONS`` versions. Deleting a whole
    version also discards its label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        *,
        prune: bool = False,
    ):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._prunes = prune

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        return self._read(self.versions(), partitions)

    def write(
        self,
        df: DataFrame,
        label: str = "",
        replacing: Iterable[str] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Atomically replace the partitions present in ``df``.

        Partitions listed in ``replacing`` are replaced even if ``df`` has no rows for them.
        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        write_fn = write_unshuffled if clustered else write_parquet
        with self.new_version(label) as path:
            write_fn(
                df.select(*self.schema.names), path, self.partition_by, mode="append"
            )
            for value in replacing:
                filesystem.make_folder(
                    self.spark, f"{path}/{self.partition_by}={value}"
                )
        self._prune()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> list[str]:
        """Replace the partitions in ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        ``label`` is an idempotency key: the write is skipped if a version with that label already
        exists. Returns the affected partition values.
        """
        if label and (committed_version := self.labelled(label)):
            return list(self._partitions_in([committed_version]))
        with staged(changes_df) as staged_df:
            affected_partitions = partition_values(staged_df, self.partition_by)
            self.write(merge_fn(self.read(affected_partitions), staged_df), label)
        return affected_partitions

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return list(self._partitions_in(self.versions()))

    def _read(
        self, versions: list[Version], partitions: Iterable[object] | None
    ) -> DataFrame:
        if not self.partition_by:
            return self._scan([version.path for version in versions[-1:]])
        folders = self._partitions_in(versions)
        selected = folders.keys() if partitions is None else set(map(str, partitions))
        return self._scan(
            [folder for value, folder in folders.items() if value in selected]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return _scan(self.spark, self.path, paths, self.schema)

    def _partitions_in(self, versions: list[Version]) -> dict[str, str]:
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix): f"{version.path}/{name}"
            for version in versions
            for name in version.entries
            if name.startswith(prefix)
        }

    def _in_use(self, versions: list[Version]) -> set[str]:
        if self.partition_by:
            return set(self._partitions_in(versions).values())
        return super()._in_use(versions)

    def _prune(self) -> None:
        if not self._prunes:
            return
        candidates = self._complete[:-GRACE_VERSIONS]
        retained = []
        in_use = self._in_use(candidates)
        for version in candidates:
            active = tuple(
                name for name in version.entries if f"{version.path}/{name}" in in_use
            )
            if active:
                retained.append(replace(version, entries=active))
            if version.number in self._own and active:
                for name in set(version.entries).difference(active):
                    self._own[version.number].remove_entry(name)
            elif version.number in self._own:
                self._own.pop(version.number).remove()
        self._complete[: len(candidates)] = retained


class MergingTable(VersionedTable):
    """A merge-on-read table to which micro-batches append changes without reading existing rows.

    ``merge_fn`` reduces existing and appended rows to one per key and must be associative. It is
    applied to pending changes at read time. Once ``max_pending`` change sets have accumulated, the
    next batch compacts them into the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        max_pending: int = 24,
    ):
        super().__init__(spark, path, schema, partition_by, prune=True)
        self._combine = merge_fn
        self._max_pending = max_pending

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        compacted_versions, pending_paths = _split_pending(self.versions())
        return self._combined(compacted_versions, self._scan(pending_paths), partitions)

    def add(self, changes_df: DataFrame, label: str) -> None:
        """Append changes that match the table schema, unless ``label`` is already committed."""
        if self.labelled(label):
            return
        changes_df = changes_df.to(self.schema)
        compacted_versions, pending_paths = _split_pending(self.versions())
        if len(pending_paths) < self._max_pending:
            with self.new_version(label) as path:
                write_parquet(changes_df, f"{path}/{_CHANGES}")
            self._prune()
            return
        pending_df = changes_df.union(self._scan(pending_paths))
        partitions = (
            partition_values(pending_df, self.partition_by)
            if self.partition_by
            else None
        )
        self.write(self._combined(compacted_versions, pending_df, partitions), label)

    def _combined(
        self,
        compacted: list[Version],
        pending_df: DataFrame,
        partitions: Iterable[object] | None,
    ) -> DataFrame:
        if partitions is not None:
            partitions = list(map(str, partitions))
            pending_df = pending_df.filter(in_partitions(self.partition_by, partitions))
        return self._combine(
            self._read(compacted, partitions).union(pending_df)
        ).select(*self.schema.names)

    def _in_use(self, versions: list[Version]) -> set[str]:
        compacted_versions, pending_paths = _split_pending(versions)
        return super()._in_use(compacted_versions).union(pending_paths)


def _split_pending(versions: list[Version]) -> tuple[list[Version], list[str]]:
    """Return the compacted versions and the paths of changes written since the last compaction."""
    compacted = [version for version in versions if _CHANGES not in version.entries]
    last_compacted = compacted[-1].number if compacted else 0
    return compacted, [
        f"{v.path}/{_CHANGES}" for v in versions if v.number > last_compacted
    ]


class BatchTable:
    """Streaming output partitioned by ``batch_id``. Replaying a batch replaces its partition.

    Reading or writing a batch accesses only its own partition, regardless of table size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, preserving row order. ``df`` does not need a ``batch_id`` column."""
        columns = [name for name in self.schema.names if name != "batch_id"]
        with VersionedFolder(
            self.spark, f"{self.path}/batch_id={batch_id}"
        ).new_version() as path:
            write_parquet(df.select(*columns), path, mode="append")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or only ``batch_ids``. Missing batches are ignored."""
        id_glob = "*" if batch_ids is None else f"{{{','.join(map(str, batch_ids))}}}"
        markers = filesystem.glob(
            self.spark, f"{self.path}/batch_id={id_glob}/*/{_COMMIT_MARKER}"
        )
        folders = sorted((marker.rpartition("/")[0] for marker in markers), key=len)
        latest_by_batch = {folder.rpartition("/")[0]: folder for folder in folders}
        return _scan(self.spark, self.path, list(latest_by_batch.values()), self.schema)


def _scan(
    spark: SparkSession, base_path: str, paths: list[str], schema: StructType
) -> DataFrame:
    if not paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*schema.names)
    )
