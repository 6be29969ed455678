"""The output directory where jobs write their tables, documents and logs.

    <table>/<version>/<stem>.parquet     table data, partitioned by month for aggregates and facts
    <table>/<version>/<stem>.csv         optional CSV copy with a header
    <table>/<version>/<other>.parquet    small side tables, such as a file manifest
    <table>/<version>/_FINISHED          completion marker, written last; versions without it are never read
    logs/<log>.jsonl/<version>           appended log records

Every write creates a new version, so nothing is overwritten and an interrupted job leaves earlier output intact.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from rxlake.functions.months import PARTITION, month_partition, get_partition_for_month
from rxlake.sources import filesystem
from rxlake.sources.scratch import new_scratch_path, write_with_metrics

log = logging.getLogger(__name__)

_FINISHED_MARKER = "_FINISHED"
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def new_version() -> str:
    """Generate a unique version ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV with a header and doubled quotes, preserving the whitespace that Spark trims by default."""
    writer = df.write.options(**_FAST_GZIP) if compressed else df.write
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def by_month(rows: DataFrame) -> DataFrame:
    """Add the partition column for `year_month` and rebalance each month into as few tasks as its size allows."""
    return rows.withColumn(PARTITION, month_partition()).hint("rebalance", PARTITION)


@dataclass(frozen=True)
class SavedTable:
    """A completed table version; `rows` reads from the written files."""

    rows: DataFrame
    row_count: int
    parquet_path: str
    csv_path: str | None


class OutputFolder:
    """Reads and writes an output directory for one run. `root` defaults to a new directory in shared scratch space.

    With `compress_csv`, the CSV copies of monthly tables (the large ones) are gzipped.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, compress_csv: bool = False
    ):
        self.spark = spark
        self.compress_csv = compress_csv
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self.run_id = new_version()

    def new_folder(self, name: str) -> str:
        """Return the path for a new version of `name`."""
        return f"{self.root}/{name}/{new_version()}"

    def save(
        self,
        name: str,
        df: DataFrame,
        stem: str | None = None,
        csv: bool = True,
        csv_order: Sequence[str] = (),
        monthly: bool = False,
        origin: Mapping[str, str] | None = None,
        beside: Mapping[str, DataFrame] | None = None,
    ) -> SavedTable:
        """Write a new table version. The CSV is exported from the Parquet output, so `df` is computed only once.

        A `monthly` table is partitioned and must be prepared with `by_month`. `origin` records the data's provenance.
        Side tables in `beside` are committed atomically with the main table.
        """
        folder, stem = self.new_folder(name), stem or name
        parquet_path = f"{folder}/{stem}.parquet"
        csv_path = f"{folder}/{stem}.csv" if csv else None
        partition_cols = [PARTITION] if monthly else []
        metadata = write_with_metrics(
            df,
            lambda rows: rows.write.parquet(parquet_path, partitionBy=partition_cols),
            row_count=count("*"),
        )
        metadata |= {
            "stem": stem,
            "schema": df.schema.jsonValue(),
            "monthly": monthly,
            "origin": origin or {},
        }
        rows = self._read(folder, metadata)
        if csv_path:
            write_csv(
                rows.orderBy(*csv_order) if csv_order else rows,
                csv_path,
                monthly and self.compress_csv,
            )
        for side_table, side_df in (beside or {}).items():
            side_df.write.parquet(f"{folder}/{side_table}.parquet")
            metadata.setdefault("beside", {})[side_table] = side_df.schema.jsonValue()
        filesystem.write_text(
            self.spark, f"{folder}/{_FINISHED_MARKER}", json.dumps(metadata)
        )
        log.info("wrote %d rows to %s", metadata["row_count"], parquet_path)
        return SavedTable(rows, metadata["row_count"], parquet_path, csv_path)

    def _open(self, folder: str, stem: str, schema: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{folder}/{stem}.parquet"
        )

    def _read(
        self, folder: str, metadata: dict, months: Sequence[str] | None = None
    ) -> DataFrame:
        rows = self._open(folder, metadata["stem"], metadata["schema"])
        if not metadata.get("monthly"):
            return rows
        if months is not None:
            rows = rows.filter(
                col(PARTITION).isin(
                    [get_partition_for_month(month) for month in months]
                )
            )
        return rows.drop(PARTITION)

    def _newest(self, name: str) -> tuple[str, dict] | None:
        """Return the directory and metadata of the latest completed version, or None."""
        for version in reversed(
            filesystem.list_names(self.spark, f"{self.root}/{name}")
        ):
            folder = f"{self.root}/{name}/{version}"
            if filesystem.exists(self.spark, f"{folder}/{_FINISHED_MARKER}"):
                return folder, json.loads(
                    filesystem.read_text(self.spark, f"{folder}/{_FINISHED_MARKER}")
                )
        return None

    def origin(self, name: str) -> dict[str, str] | None:
        """Return the provenance of a table's latest completed version, or None if there is no such version."""
        latest = self._newest(name)
        return latest and latest[1].get("origin", {})

    def load(self, name: str, months: Sequence[str] | None = None) -> DataFrame | None:
        """Return a table's latest completed version, or None. `months` prunes the partitions of a monthly table."""
        latest = self._newest(name)
        return latest and self._read(*latest, months)

    def load_partitions(self, name: str) -> DataFrame:
        """Return the latest completed version of an existing monthly table, including its partition column."""
        folder, metadata = self._newest(name)
        return self._open(folder, metadata["stem"], metadata["schema"])

    def load_beside(self, name: str, side_table: str) -> DataFrame | None:
        """Return a side table saved with the latest completed version of `name`, or None."""
        folder, metadata = self._newest(name) or (None, {})
        schema = metadata.get("beside", {}).get(side_table)
        return schema and self._open(folder, side_table, schema)

    def save_document(self, name: str, document: dict) -> str:
        """Write a small nested JSON document and return its path."""
        path = f"{self.new_folder(name)}/{name}.json"
        filesystem.write_text(
            self.spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
        )
        log.info("wrote %s", path)
        return path

    def append_log(
        self, name: str, records: DataFrame, **measures: Column
    ) -> dict[str, Any]:
        """Append records tagged with the run ID to a JSON Lines log, and return the requested metrics."""
        path = self.new_folder(f"logs/{name}.jsonl")
        return write_with_metrics(
            self.stamp(records),
            lambda rows: rows.write.json(path, ignoreNullFields=False),
            **measures,
        )

    def append_csv_log(self, name: str, records: DataFrame) -> None:
        """Append records tagged with the run ID to a CSV log."""
        write_csv(self.stamp(records), self.new_folder(f"logs/{name}.csv"))

    def note(self, name: str, **record: Any) -> None:
        """Write one record to a JSON Lines log and the Python logger, without running a Spark job."""
        line = json.dumps({"run_id": self.run_id, **record})
        filesystem.write_text(
            self.spark,
            f"{self.new_folder(f'logs/{name}.jsonl')}/record.json",
            line + "\n",
        )
        log.info("%s: %s", name, line)

    def report_failed_feed(self, feed: str, error: Exception | str) -> None:
        """Log why a feed was skipped, so the job can continue with the remaining feeds."""
        log.warning("left out %s: %s", feed, error)
        self.note("feed_failures", feed=feed, error=str(error))

    def report_skipped(self, files_df: DataFrame) -> None:
        """Log each `path` with a non-null `problem`, so the job can continue without that file."""
        skipped_df = files_df.filter(col("problem").isNotNull()).select(
            "path", "problem"
        )
        metrics = self.append_log(
            "skipped_files", skipped_df, files=count("*"), example=F.min("path")
        )
        if metrics["files"]:
            log.warning(
                "skipped %d files such as %s; see %s/logs/skipped_files.jsonl",
                metrics["files"],
                metrics["example"],
                self.root,
            )

    def read_log(self, name: str) -> DataFrame:
        """Read the records of all runs from a JSON Lines log."""
        return self.spark.read.json(
            f"{self.root}/logs/{name}.jsonl", recursiveFileLookup=True
        )

    def stamp(self, records: DataFrame) -> DataFrame:
        """Add the run ID as the first column."""
        return records.select(lit(self.run_id).alias("run_id"), "*")
