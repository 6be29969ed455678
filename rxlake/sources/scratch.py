"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that feed the next step of an iteration, are materialized there once. This lets them
survive executor loss, truncates their lineage, and gives Spark accurate size statistics for planning the next step.

Each table is owned by the `ScratchScope` that created it, and is deleted once that scope no longer needs it.
"""

import atexit
import logging
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rxlake.sources import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch_scope", default=None)

_SOURCES_WITHOUT_FILES = ("LocalRelation", "Range", "OneRowRelation", "CTERelationRef")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="rxlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{get_shared_folder(spark)}/rxlake-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def get_input_path_names(frame: DataFrame) -> set[str] | None:
    """Return the input path basenames of the plan and its subqueries, or None if a source (e.g. an RDD) is opaque."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = frame._jdf.queryExecution().analyzed()
    names = set()
    for subplan in (plan, *to_list(plan.subqueriesAll())):
        for leaf in to_list(subplan.collectLeaves()):
            node_name = leaf.nodeName()
            if (
                node_name == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                names.update(
                    path.getName()
                    for path in to_list(leaf.relation().location().rootPaths())
                )
            elif node_name not in _SOURCES_WITHOUT_FILES:
                return None
    return names


class ScratchScope:
    """Context manager that owns the tables `materialize` creates in its block, including via `run_concurrently`.

    The tables are deleted on exit, even after an error, except those read by a result passed to `hand_on`, which
    transfer to the parent scope. Tables created outside any scope remain until the shared directory is cleared.
    Only paths generated by `new_table_path` within this scope are ever deleted.
    """

    def __init__(self):
        self.tables: dict[str, SparkSession] = {}
        self._results: list[DataFrame] = []

    def __enter__(self) -> "ScratchScope":
        self._entry = _scope.set(self)
        return self

    def __exit__(self, *error) -> None:
        _scope.reset(self._entry)
        self.keep_only()
        if parent_scope := _scope.get():
            parent_scope.tables.update(self.tables)

    def hand_on(self, result: DataFrame) -> DataFrame:
        """Retain the tables that `result` depends on beyond this scope, and return `result`."""
        self._results.append(result)
        return result

    def keep_only(self, *required_dfs: DataFrame) -> None:
        """Delete the scope's tables not read by `required_dfs` or its results, e.g. a previous iteration's output."""
        inputs = (
            [get_input_path_names(frame) for frame in (*required_dfs, *self._results)]
            if self.tables
            else []
        )
        if None in inputs:
            return
        for path in [
            path
            for path in self.tables
            if not any(path.rpartition("/")[2] in names for names in inputs)
        ]:
            try:
                filesystem.remove_tree(self.tables.pop(path), path)
            except Py4JError as error:
                log.warning("could not release %s: %s", path, error)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job or operator to delete its intermediate tables on return, except those its result depends on."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ScratchScope() as scope:
            return scope.hand_on(job(*args, **kwargs))

    return wrapper


def write_with_metrics(
    frame: DataFrame, write_fn: Callable[[DataFrame], None], **measures: Column
) -> dict[str, Any]:
    """Write the DataFrame and return the requested metrics, observed in the same pass."""
    if not measures:
        write_fn(frame)
        return {}
    observation = Observation()
    write_fn(
        frame.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    )
    return observation.get


def write_and_read(
    frame: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet table, read it back, and return it with the metrics observed during the write."""
    metrics = write_with_metrics(frame, lambda df: df.write.parquet(path), **measures)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), metrics


def new_table_path(spark: SparkSession) -> str:
    """Return a unique table path, registered for cleanup with the current scope if there is one."""
    path = new_scratch_path(spark, "table")
    if scope := _scope.get():
        scope.tables[path] = spark
    return path


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the requested metrics without an extra pass."""
    return write_and_read(frame, new_table_path(frame.sparkSession), **measures)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to the shared directory and read it back, so it is computed only once."""
    return materialize_with_metrics(frame)[0]


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block, leaving no files behind. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
