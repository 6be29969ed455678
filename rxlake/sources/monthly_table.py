"""A month-partitioned Parquet table that is updated through numbered commits.

A commit writes new copies of only the affected months, then a small commit file with each month's current location.
Readers see the previous snapshot until that file exists, so an interrupted update can safely be retried.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxlake.errors import MissingInputError
from rxlake.functions.months import PARTITION, month_partition
from rxlake.sources import filesystem
from rxlake.sources.outputs import by_month, new_version
from rxlake.sources.scratch import held, write_and_read

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(keys: Sequence[str]) -> Merge:
    """Return a merge function that upserts rows on the given (non-null) key columns."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(keys), "left_anti"
    ).unionByName(updates_df)


class SideTableWrite(NamedTuple):
    """The result of a side table write: the rows, their metrics, and the metadata needed to commit them."""

    rows: DataFrame
    measured: dict[str, Any]
    note: dict[str, list[str]]


class MonthlyTable:
    """A table under `root`, partitioned on its `year_month` column. Supports only one writer at a time.

    `notes` holds metadata committed atomically with the rows, such as the ID of the last batch written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        commits = filesystem.list_names(spark, f"{root}/commits")
        latest_commit = (
            filesystem.read_text(spark, f"{root}/commits/{commits[-1]}")
            if commits
            else None
        )
        self._state = (
            json.loads(latest_commit)
            if latest_commit
            else {"number": 0, "months": {}, "notes": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._state["number"] > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata as of the latest commit."""
        return self._state["notes"]

    @property
    def folders(self) -> dict[str, list[str]]:
        """The current data directories of each month partition."""
        return {
            month: [f"{self.root}/{path}" for path in paths]
            for month, paths in self._state["months"].items()
        }

    def superseded_folders(self) -> list[str]:
        """List partition directories not referenced by the latest commit. Deletion is left to retention."""
        data_dir = f"{self.root}/data"
        active_paths = {path for paths in self.folders.values() for path in paths}
        versions = (
            f"{data_dir}/{name}" for name in filesystem.list_names(self.spark, data_dir)
        )
        paths = (
            f"{version}/{name}"
            for version in versions
            for name in filesystem.list_names(self.spark, version)
        )
        return [path for path in paths if path not in active_paths]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given month partitions."""
        if not self.exists:
            raise MissingInputError(f"nothing is stored in {self.root}")
        folders = [
            path
            for month, paths in self.folders.items()
            if months is None or month in months
            for path in paths
        ]
        return self.spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*folders)

    def upsert(self, updates_df: DataFrame, merge: Merge, **notes: Any) -> None:
        """Rewrite the affected months as `merge(existing_df, updates_df)`. The initial load skips the merge."""
        if not self.folders:
            self.replace(updates_df, **notes)
            return
        with held(updates_df):
            affected_months = {
                month
                for (month,) in updates_df.select(month_partition())
                .distinct()
                .collect()
            }
            merged_df = merge(self.read(affected_months), updates_df)
            paths = self._write(by_month(merged_df))
        self._commit(
            merged_df.schema,
            self._state["months"] | {month: [path] for month, path in paths.items()},
            notes,
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(
            rows.schema,
            {month: [path] for month, path in self._write(by_month(rows)).items()},
            notes,
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without a rewrite or a shuffle. Each task writes one file per month in its input."""
        partitioned_df = (
            rows
            if PARTITION in rows.columns
            else rows.withColumn(PARTITION, month_partition())
        )
        existing = self._state["months"]
        updated = {
            month: [*existing.get(month, []), path]
            for month, path in self._write(partitioned_df).items()
        }
        self._commit(partitioned_df.drop(PARTITION).schema, existing | updated, notes)

    def write_page(
        self, side_table: str, rows: DataFrame, **measures: Column
    ) -> SideTableWrite:
        """Stage rows for a side table, such as a ledger. They become visible once the returned `note` is committed."""
        folder = f"{side_table}/{new_version()}"
        written_df, metrics = write_and_read(rows, f"{self.root}/{folder}", **measures)
        return SideTableWrite(
            written_df, metrics, {side_table: [*self.notes.get(side_table, []), folder]}
        )

    def read_pages(self, side_table: str, schema: str) -> DataFrame:
        """Read the committed rows of a side table."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in self.notes.get(side_table, []))
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = f"data/{new_version()}"
        rows.write.partitionBy(PARTITION).parquet(f"{self.root}/{folder}")
        partition_dirs = filesystem.list_names(self.spark, f"{self.root}/{folder}")
        return {
            name.removeprefix(f"{PARTITION}="): f"{folder}/{name}"
            for name in partition_dirs
        }

    def _commit(
        self,
        schema: StructType,
        months: Mapping[str, list[str]],
        notes: Mapping[str, Any],
    ) -> None:
        state = {
            "number": self._state["number"] + 1,
            "months": months,
            "notes": {**self.notes, **notes},
            "schema": schema.jsonValue(),
        }
        filesystem.write_text(
            self.spark,
            f"{self.root}/commits/{state['number']:010d}.json",
            json.dumps(state),
        )
        self._state = state
