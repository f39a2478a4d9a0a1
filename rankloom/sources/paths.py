"""Filesystem operations that Spark's readers and writers do not provide, for any Hadoop-compatible store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Metadata written alongside data files: commit markers, uncommitted attempts and checksums.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\w+|\..+\.crc"
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_path_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input path {path} does not exist")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_parent_uri(spark: SparkSession, path: str) -> str:
    """Return the parent folder's URI with a trailing slash, formatted as in Spark's file metadata."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    parent = spark._jvm.org.apache.hadoop.fs.Path(
        fs.makeQualified(hadoop_path).getParent().toString()
    )
    return parent.toUri().toString().rstrip("/") + "/"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def reject_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the input has names starting with ``_`` or ``.``, which Spark silently skips."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hidden_paths = (
        [path]
        if hadoop_path.getName().startswith(("_", ".")) and fs.isFile(hadoop_path)
        else []
    )
    parent_glob = escape_glob(path)
    while not hidden_paths and fs.globStatus(
        _get_filesystem_and_path(spark, f"{parent_glob}/*")[1]
    ):
        matches = glob_paths(spark, f"{parent_glob}/[_.]*")
        hidden_paths = [
            match
            for match in matches
            if not _METADATA_FILE_PATTERN.fullmatch(match.rpartition("/")[2])
        ]
        parent_glob += "/*"
    if hidden_paths:
        raise ValueError(
            f"Spark cannot read a name that begins with '_' or '.'; rename {', '.join(hidden_paths[:10])}"
        )


def list_input_uris(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in a ``file`` column, formatted as in Spark's file metadata.

    The file list stays in the JVM.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).selectExpr(
        "regexp_replace(value, '^([^:]+):///', '$1:/') AS file"
    )


def list_subfolders_containing(
    spark: SparkSession, path: str, pattern: str, file_name: str
) -> list[str]:
    """Return the sorted names of the subfolders of ``path`` that match a glob pattern and contain ``file_name``."""
    fs, file_glob = _get_filesystem_and_path(
        spark, f"{escape_glob(path)}/{pattern}/{file_name}"
    )
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(file_glob) or []
    )


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
