"""Import landed CSV files and workbooks as Parquet source tables for downstream jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from rxlake.feeds import FEEDS, Feed
from rxlake.functions.text import ColumnOrName, file_name, matches_glob
from rxlake.operators.ordering import with_global_rank
from rxlake.plans.ingest.delivery import get_landing_source
from rxlake.plans.lookups.files import (
    CONCESSION_HEADERS,
    CROSSWALK_HEADERS,
    SNAPSHOT_GLOB,
    SUPERSESSION_HEADERS,
    TRUST_GLOB,
    read_code_pairs,
    read_hierarchy_rows,
    lookup_files,
    read_trust_board_pairs,
    read_workbook_rows,
)
from rxlake.session import map_concurrently, run_concurrently
from rxlake.sources import filesystem
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import releases_scratch, write_and_read
from rxlake.sources.tables import has_table, read_lookup_files, create_small_df


def _with_load_order(df: DataFrame, *order_cols: ColumnOrName) -> DataFrame:
    """Replace the path and in-file position columns with `source_file` and a global `row_ord`."""
    ranked = with_global_rank(
        df.withColumn("source_file", file_name("path")), order_cols, "row_ord"
    )
    return ranked.drop("path", "record_no", "sheet_row")


def _read_workbook_tables(
    files: DataFrame, output: OutputFolder, loose_headers: bool
) -> dict[str, DataFrame]:
    workbooks = files.filter(col("path").endswith(".xlsx"))
    crosswalk, supersessions, concessions = read_workbook_rows(
        workbooks,
        None if loose_headers else output,
        CROSSWALK_HEADERS,
        SUPERSESSION_HEADERS,
        CONCESSION_HEADERS,
    )
    if loose_headers:
        matched_paths = reduce(
            DataFrame.unionByName,
            [
                df.select("path").distinct()
                for df in (crosswalk, supersessions, concessions)
            ],
        )
        pairs = read_code_pairs(files.join(matched_paths, "path", "left_anti"), output)
        pairs = pairs.select(
            "path", col("record_no").alias("sheet_row"), "bnf_code", "snomed_code"
        )
        crosswalk = crosswalk.unionByName(pairs, allowMissingColumns=True)
    modified_times = files.select("path", col("modified_at").alias("file_modified_at"))
    return {
        "code_crosswalk": _with_load_order(
            crosswalk.join(modified_times, "path"), "path", "sheet_row"
        ),
        "vmp_supersessions": _with_load_order(
            supersessions, "source_file", "path", "sheet_row"
        ),
        "price_concessions": concessions.select(*CONCESSION_HEADERS),
    }


@releases_scratch
def import_source_tables(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    primary_trusts: str = TRUST_GLOB,
    fallback_trusts: str = f"fallback_{TRUST_GLOB}",
    loose_headers: bool = False,
) -> DataFrame:
    """Write the landed files as source tables in a data folder, and return the row count of each table.

    Feed files and hierarchy snapshots are identified by file name, and trust lists by the two glob patterns. Crosswalk,
    supersession and concession workbooks are identified by their headers. For conflicts among trust lists or among
    supersession lists, the file whose name sorts last takes precedence. With `loose_headers`, any other file whose
    headers mention both BNF and SNOMED codes is appended to the crosswalk with a null product level. Unusable files
    are recorded in the `skipped_files` log.

    Tables are written to a staging folder and moved into place only after all writes succeed. Tables from a previous
    import are backed up under `replaced`, so the job is safe to interrupt or rerun.
    """
    output = OutputFolder(spark, out_dir)
    landing = get_landing_source(spark, base_dir)
    staging_dir = output.new_folder("drafts")
    backup_dir = output.new_folder("replaced")

    def read_feed_lines(feed: Feed) -> DataFrame:
        batch = landing.read(
            feed, lambda df, by: df.select(*by, *feed.columns, "record_count")
        )
        output.report_skipped(batch.files)
        return batch.rows.select(*feed.columns, file_name("path").alias("source_file"))

    def read_feeds() -> dict[str, DataFrame]:
        return {
            feed.table: lines
            for feed, lines in zip(
                FEEDS, map_concurrently(spark, read_feed_lines, FEEDS)
            )
        }

    def read_hierarchy() -> dict[str, DataFrame]:
        df = read_hierarchy_rows(lookup_files(spark, base_dir, SNAPSHOT_GLOB), output)
        return {"bnf_hierarchy": _with_load_order(df, "path", "bnf_presentation_code")}

    def read_trusts() -> dict[str, DataFrame]:
        globs = {"primary": primary_trusts, "fallback": fallback_trusts}
        trust_lists = {
            name: read_trust_board_pairs(lookup_files(spark, base_dir, glob), output)
            for name, glob in globs.items()
        }
        tagged_lists = [
            df.select(lit(name).alias("source_list"), "*")
            for name, df in trust_lists.items()
        ]
        register = reduce(DataFrame.unionByName, tagged_lists).withColumnsRenamed(
            {"ods_code": "organisation_code", "icb_code": "high_level_health_geography"}
        )
        return {
            "trust_register": _with_load_order(
                register, desc("source_file"), "path", "source_list", "record_no"
            )
        }

    def read_workbooks() -> dict[str, DataFrame]:
        files = read_lookup_files(spark, base_dir)
        for glob in (SNAPSHOT_GLOB, primary_trusts, fallback_trusts):
            files = files.filter(~matches_glob(file_name("path"), glob))
        return _read_workbook_tables(files, output, loose_headers)

    def stage_table(table: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = table
        _, metrics = write_and_read(
            df, f"{staging_dir}/{name}.parquet", count=count("*")
        )
        return name, metrics["count"]

    tables = [
        table
        for group in run_concurrently(
            spark, read_feeds, read_hierarchy, read_trusts, read_workbooks
        )
        for table in group.items()
    ]
    row_counts = map_concurrently(spark, stage_table, tables)
    for name, _ in row_counts:
        if has_table(spark, output.root, name):
            filesystem.move(
                spark, f"{output.root}/{name}.parquet", f"{backup_dir}/{name}.parquet"
            )
        filesystem.move(
            spark, f"{staging_dir}/{name}.parquet", f"{output.root}/{name}.parquet"
        )
    return create_small_df(spark, row_counts, "table_name string, row_count bigint")
