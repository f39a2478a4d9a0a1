"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.paths import TemporaryFolder

_SCRATCH_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root: ``spark.checkpoint.dir``, or else the SparkContext's checkpoint directory.

    Only a local session may leave both unset, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rankloom-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the scratch root. It is removed when its scope or the application exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"rankloom-{label}")
    _SCRATCH_SCOPE.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the ``with`` block on exit. Recommended for long-running applications.

    Results built inside the block must be consumed before it exits.
    """
    folders: list[TemporaryFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so that it is computed only once.

    This truncates the lineage and freezes any random or order-dependent columns. Unlike a checkpoint, the
    table is columnar and has a known size, which later passes use for pruning and join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_nondeterministic(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan has nondeterministic expressions; otherwise return it unchanged."""
    return (
        df if df._jdf.queryExecution().analyzed().deterministic() else materialize(df)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint under the scratch root, for rows too wide to read in columnar batches."""
    spark = df.sparkSession
    root = get_scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
