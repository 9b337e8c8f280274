"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_single_machine
from tillstream.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_steps: ContextVar[list["Steps"]] = ContextVar("temporary_steps")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; on a single machine, a temporary one if that is unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return spark.sparkContext.getCheckpointDir()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory so that the result survives executor loss.

    A written table has accurate size statistics. `checkpoint()` would carry over the planner's estimate, which
    every self-join squares, so in an iterative job its number of digits would grow exponentially.
    """
    return Steps(rows.sparkSession).advance(rows)


class Steps:
    """Truncates lineage in a loop whose steps each need only the previous one, deleted once the next is written."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, f"{shared_folder(spark)}/tillstream")
        self._last: str | None = None
        _temporary_steps.get([]).append(self)

    def advance(self, rows: DataFrame) -> DataFrame:
        name = f"step-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder.path}/{name}")
        self.discard()
        self._last = name
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self._folder.path}/{name}"
        )

    def discard(self) -> None:
        """Delete the latest checkpoint written by this instance."""
        if self._last:
            self._folder.remove(self._last)
        self._last = None


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the checkpoints that `truncate_lineage` and new `Steps` wrote in the block on this thread.

    Results needed afterwards must be saved before exit, for example by a `Steps` created outside the block.
    """
    registered_steps = []
    token = _temporary_steps.set(registered_steps)
    try:
        yield
    finally:
        _temporary_steps.reset(token)
        for steps in registered_steps:
            steps.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
