"""Metadata operations and small-file I/O for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Name prefixes of the entries in a Spark job's output folder, whether or not the job completed.
_JOB_OUTPUT_PATTERN = re.compile(r"_|\.spark-staging|part-|\w+=")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str, position: int, length: int) -> bytes:
    """Read a small byte range from a file. A negative position is relative to the end."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(
            position if position >= 0 else size_in_bytes(spark, path) + position
        )
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def glob_recursive(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the paths under a folder whose names match a glob pattern."""
    paths = []
    while True:
        fs, wildcard_path = _resolve_path(spark, f"{folder}/*")
        if not fs.globStatus(wildcard_path):
            return paths
        matches = fs.globStatus(_resolve_path(spark, f"{folder}/{pattern}")[1])
        paths += [status.getPath().toString() for status in matches]
        folder += "/*"


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but previous job output, since an overwrite deletes it."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_names(spark, path):
        if not _JOB_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"will not replace {path}: {name} is not the output of a job"
            )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path, 0, size_in_bytes(spark, path)).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A temporary folder that is deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/spindlecast-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
