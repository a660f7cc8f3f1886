"""Manage intermediate tables in the shared folder set by ``spark.checkpoint.dir``.

Materializing a table protects it from executor loss, truncates the lineage of iterative jobs, and
provides a known size for deciding whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.files import TemporaryFolder, check_replaceable

_run_folders: dict[str, TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_broadcasts: ContextVar[list[Broadcast] | None] = ContextVar(
    "scope_broadcasts", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.conf.get("spark.master").partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a unique temp path, valid until the enclosing :func:`scratch_scope` or run ends."""
    folder = _scope.get()
    if folder is None:
        parent = shared_folder(spark)
        if parent not in _run_folders:
            _run_folders[parent] = TemporaryFolder(spark, parent)
        folder = _run_folders[parent]
    return f"{folder.path}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch tables and broadcasts on exit to avoid leaks in long jobs."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    broadcasts = []
    scope_token = _scope.set(folder)
    broadcasts_token = _broadcasts.set(broadcasts)
    try:
        yield
    finally:
        _scope.reset(scope_token)
        _broadcasts.reset(broadcasts_token)
        for broadcast in broadcasts:
            broadcast.destroy()
        folder.remove()


def broadcast_value[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value, destroyed when the enclosing :func:`scratch_scope` exits."""
    broadcast = spark.sparkContext.broadcast(value)
    if (broadcasts := _broadcasts.get()) is not None:
        broadcasts.append(broadcast)
    return broadcast


def materialize(
    rows: DataFrame, path: str | None = None, bulky: bool = False
) -> DataFrame:
    """Write ``rows`` as a Parquet table, by default in scratch space, and read it back.

    Any existing table at ``path`` is overwritten.

    Set ``bulky`` when each row holds thousands of vectors. This writes smaller row groups, because
    the reader decodes up to 4,096 rows of a row group at once.
    """
    spark = rows.sparkSession
    if path is None:
        path = scratch_path(spark)
    else:
        check_replaceable(spark, path)
    options = {"parquet.block.size": 8 * 2**20} if bulky else {}
    rows.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_row_ids(rows: DataFrame, id_col: str, bulky: bool = False) -> DataFrame:
    """Add arbitrary unique row IDs and materialize the result so they are stable across scans."""
    return materialize(
        rows.withColumn(id_col, F.monotonically_increasing_id()), bulky=bulky
    )
