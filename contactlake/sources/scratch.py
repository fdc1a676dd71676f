"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from contactlake.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, cleaned up when the current scope or the application ends."""
    return f"{_get_temp_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str = "step", spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, using its own session unless `spark` is given.

    This truncates the lineage, fixes nondeterministic values, and lets Spark choose join strategies by actual size.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `step` and delete any intermediate results it created."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        df = step()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class LoopState:
    """Checkpoints a DataFrame across iterations. Each checkpoint deletes the previous one, which must not be read again."""

    def __init__(self, label: str):
        self._purpose = label
        self._folder: TemporaryFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as the latest checkpoint and read it back."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, _get_temp_folder(spark).path)
        path = f"{self._folder.path}/{self._purpose}"
        df.write.parquet(path)
        if previous_folder:
            previous_folder.remove()
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_temp_folder(spark).path)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def _get_temp_folder(spark: SparkSession) -> TemporaryFolder:
    if scope_folder := _current_scope.get():
        return scope_folder
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
