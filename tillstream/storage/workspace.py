"""The root directory for a job's tables, topics, models and streaming checkpoints."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillstream.scratch import shared_folder
from tillstream.storage.folders import Folder
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import KeyedLayout, Layout
from tillstream.storage.table import Table, read_stored_layout
from tillstream.storage.topic import Topic


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at `path` using its stored layout."""
    layout = read_stored_layout(spark, path)
    if not layout:
        raise FileNotFoundError(f"there is no table at {path}")
    return (
        KeyedTable(spark, path, layout)
        if isinstance(layout, KeyedLayout)
        else Table(spark, path, layout)
    )


class Workspace:
    """A job's storage root. Reuse `path` to resume a job, or omit it to start fresh in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path)
            if path
            else f"{shared_folder(spark)}/tillstream/{_generate_unique_name()}"
        )

    def inside(self, name: str) -> "Workspace":
        """Return a nested workspace in a subdirectory, for jobs with multiple components."""
        return Workspace(self.spark, f"{self.path}/{name}")

    def table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"

    def table(self, name: str, layout: Layout) -> Table:
        return Table(self.spark, self.table_path(name), layout)

    def keyed_table(self, name: str, layout: KeyedLayout) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path(name), layout)

    def stored_tables(self) -> Iterator[Table]:
        """Yield every table stored in this workspace and its nested workspaces."""
        root = Folder(self.spark, self.path)
        for name in root.names("tables"):
            if read_stored_layout(self.spark, self.table_path(name)):
                yield open_table(self.spark, self.table_path(name))
        for name in root.names():
            if root.exists(f"{name}/tables"):
                yield from self.inside(name).stored_tables()

    def topic(self, name: str, payload: str = "STRING") -> Topic:
        return Topic(self.spark, f"{self.path}/topics/{name}", payload)

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the streaming query `name`."""
        return f"{self.path}/progress/{name}"

    def new_model_path(self, name: str) -> str:
        """Return a unique path for a new model version. Versions sort by training time."""
        return f"{self.path}/models/{name}/{_generate_unique_name()}"
