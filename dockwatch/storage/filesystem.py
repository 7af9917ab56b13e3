"""Metadata operations on any file system that Spark can read: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the URI-encoded absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a Hadoop glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in fs.globStatus(hadoop_path) or ()
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Check whether a Hadoop glob matches anything, without fetching the paths from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination) or not fs.rename(
        _hadoop_path(spark, source), destination
    ):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A folder created by this run. The library never deletes any other folder.

    It is deleted by :meth:`remove` or, if ``temporary``, when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str, *, temporary: bool = True):
        self.path = path
        self._fs, self._location = _get_filesystem_and_path(spark, path)
        if self._fs.exists(self._location):
            raise FileExistsError(path)
        if not self._fs.mkdirs(self._location):
            raise OSError(f"could not create {path}")
        if temporary:
            self._fs.deleteOnExit(self._location)

    def remove_entry(self, name: str) -> None:
        """Delete the named file or subfolder."""
        self._fs.delete(self._location.suffix(f"/{name}"), True)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
