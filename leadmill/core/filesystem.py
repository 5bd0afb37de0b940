"""File system helpers built on the Hadoop FileSystem API, so that any URI scheme works."""

import re

from pyspark.sql import SparkSession

# Writer options that create a _SUCCESS marker after a completed write, even if the cluster disables it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Writer options for tables that rely on row group skipping, or whose rows are too large to decode thousands at a time.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous Spark output, so that a typo cannot wipe a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    is_spark_output = any(
        fs.exists(hadoop_path.suffix(marker)) for marker in ("/_SUCCESS", "/_temporary")
    )
    if (
        not is_spark_output
        and fs.exists(hadoop_path)
        and len(fs.listStatus(hadoop_path)) > 0
    ):
        raise FileExistsError(
            f"{path} is neither empty nor an earlier output, and will not be replaced"
        )


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_matching_children(
    spark: SparkSession, path: str, pattern: str
) -> list[re.Match]:
    """Return regex matches for the names directly under `path`, fetching the listing from the JVM as one string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)
    return list(re.finditer(rf"(?<=/){pattern}(?=,|}}\Z)", listing))


class SessionDirectory:
    """A temporary directory created by this application, deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def create_session_directory(
    spark: SparkSession, parent: str, name: str
) -> SessionDirectory:
    """Create a new temporary directory under `parent`."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"cannot make a new folder at {path}")
    return SessionDirectory(spark, path)
