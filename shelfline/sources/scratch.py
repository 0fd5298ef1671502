"""Intermediate tables in the cluster's shared checkpoint directory.

A result materialized there is computed once, survives executor loss and gives the planner its actual
size, so it is broadcast only if it is below Spark's broadcast threshold.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from shelfline.functions.sql import aliased_columns
from shelfline.sources.files import Folder

_scratch_scope: ContextVar[list["_OwnFolder"] | None] = ContextVar(
    "scratch_scope", default=None
)


class _OwnFolder(Folder):
    """A temporary folder with a unique random name. This is the only kind of folder that is ever deleted."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = f"{get_scratch_root(spark)}/shelfline-{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting.

    It then uses the system's temporary folder, in which nothing is left when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.split("[")[0] == "local":
        folder = tempfile.gettempdir()
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the scratch root and return its path. It is deleted when the application exits."""
    folder = _OwnFolder(spark, purpose)
    folder.create()
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back.

    The copy is deleted when the enclosing `scratch_scope` exits or, if there is none, when the application does.
    """
    folder = _OwnFolder(rows.sparkSession, "scratch")
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    try:
        rows.write.parquet(folder.path)
    finally:
        folder.remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_and_measure(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return table-level metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased_columns(**metrics))
    )
    return materialized_df, observation.get


def run_with_scratch_cleanup(
    build_df: Callable[[], DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Save the result of `build_df` using `store`, then delete the intermediate tables that `build_df` materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, build_df())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything materialized in the block so that long-running jobs do not accumulate scratch data."""
    folders: list[_OwnFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()
