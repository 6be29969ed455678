"""Manifests, stored with each aggregate, that list the landed files it was built from.

A manifest has one row per file: its `path` and metadata, its `records` and `cost`, the `months` it covers, and the
`sums_version` of its stored partial sums. Changes are detected by comparing it with a current file listing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from rxlake.feeds import Feed
from rxlake.functions.numbers import TOTAL_TYPE
from rxlake.plans.ingest.delivery import (
    FILE_METADATA_COLUMNS,
    FILE_METADATA_SCHEMA,
    get_landing_source,
)
from rxlake.plans.ingest.jobs import aggregate_table
from rxlake.sources import filesystem
from rxlake.sources.outputs import OutputFolder

MANIFEST = "manifest"
MANIFEST_SCHEMA = f"{FILE_METADATA_SCHEMA}, records long, cost {TOTAL_TYPE}, months array<string>, sums_version string"

NEW, CHANGED, REMOVED = DIFFERENCES = ("new", "changed", "removed")
UNCHANGED = "unchanged"


def landing_path_key(feed: Feed) -> str:
    """Return the key for the feed's landing path in a table's `origin` metadata."""
    return f"{feed.name} files"


def read_manifest(output: OutputFolder, feed: Feed) -> DataFrame | None:
    """Return the manifest of the feed's latest aggregate, or None if it is missing or not built from landed files."""
    return output.load_beside(aggregate_table(feed), MANIFEST)


def diff_manifest(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return every `path` in either input with its change `status` and manifest columns (null for new files)."""
    current_files = listing.select("path", struct(*FILE_METADATA_COLUMNS).alias("now"))
    status = (
        when(isnull("size"), NEW)
        .when(isnull("now"), REMOVED)
        .when(struct(*FILE_METADATA_COLUMNS) == col("now"), UNCHANGED)
        .otherwise(CHANGED)
    )
    return (
        manifest.join(current_files, "path", "full")
        .withColumn("status", status)
        .drop("now")
    )


def format_status_counts(status_counts: Mapping[str, int]) -> str:
    """Format file counts by status, e.g. `2 new, 1 removed`."""
    return ", ".join(
        f"{status_counts[status]} {status}"
        for status in DIFFERENCES
        if status_counts.get(status)
    )


def count_changes_since_ingest(
    output: OutputFolder, feed: Feed, base_dir: str
) -> dict[str, int]:
    """Count new, changed and removed files by status. Returns `{}` if the manifest or landing path is missing."""
    manifest = read_manifest(output, feed)
    if (
        manifest is None
        or not base_dir
        or not filesystem.exists(output.spark, base_dir)
    ):
        return {}
    diff = diff_manifest(
        manifest, get_landing_source(output.spark, base_dir).listing(feed)
    )
    return dict(
        diff.filter(col("status") != UNCHANGED).groupBy("status").count().collect()
    )
