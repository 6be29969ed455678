"""Source tables, each stored in a data directory as `NAME.parquet` (a single file or a directory of files)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlake.feeds import FEEDS
from rxlake.sources import filesystem


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return filesystem.exists(spark, f"{data_dir}/{name}.parquet")


def read_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `path`, `modified_at` and `content` from the `lookup_files` table, falling back to files in `data_dir`.

    The fallback reads CSV files and workbooks, excluding feed files, which are too large to load as a single value.
    """
    if has_table(spark, data_dir, "lookup_files"):
        return spark.read.parquet(f"{data_dir}/lookup_files.parquet")
    files = [
        file
        for file in filesystem.list_files(spark, str(data_dir))
        if file.path.lower().endswith((".csv", ".xlsx"))
        and not any(file.matches(feed.file_glob) for feed in FEEDS)
    ]
    files_df = spark.read.load(
        [filesystem.escape_pattern(file.path) for file in files if file.size],
        "binaryFile",
    )
    files_df = files_df.select(
        "path", col("modificationTime").alias("modified_at"), "content"
    )
    # Spark's reader skips zero-byte files, but jobs need to report them.
    empty_df = create_small_df(
        spark,
        [file for file in files if not file.size],
        "path string, size long, millis long",
    )
    return files_df.union(
        empty_df.select("path", timestamp_millis("millis"), lit("").cast("binary"))
    )


def table_fingerprints(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Return a fingerprint for each existing table that changes whenever any of its files changes."""
    existing_tables = (name for name in names if has_table(spark, data_dir, name))
    return {
        name: filesystem.path_fingerprint(spark, f"{data_dir}/{name}.parquet")
        for name in existing_tables
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as ledger records. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
