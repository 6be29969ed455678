"""Test helpers for building small source tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rxlake.feeds import EPD, PCA, SCMD
from rxlake.plans.warehouse.mapping import LEVELS
from rxlake.sources.scratch import ScratchScope, get_input_path_names
from rxlake.statements import build_statement

COLUMNS = {
    **{feed.table: (*feed.columns, "source_file") for feed in (EPD, PCA, SCMD)},
    "scmd_revisions": ("row_ord", "published_at", *SCMD.columns),
    "code_crosswalk": (
        "row_ord",
        "source_file",
        "file_modified_at",
        "product_level",
        "bnf_code",
        "snomed_code",
    ),
    "bnf_hierarchy": (
        "row_ord",
        "source_file",
        "year_month",
        *(
            name
            for level in (*LEVELS, "bnf_presentation")
            for name in (level, f"{level}_code")
        ),
    ),
    "trust_register": (
        "row_ord",
        "source_list",
        "organisation_code",
        "organisation_name",
        "high_level_health_geography",
    ),
    "vmp_supersessions": ("row_ord", "vmp_prev", "vmp_new"),
    "price_concessions": ("year_month", "vmp", "price_concession"),
    "feed_files": ("path", "modified_at", "content"),
    "lookup_files": ("path", "modified_at", "content"),
}

_TIMESTAMP_COLUMNS = ("published_at", "file_modified_at", "modified_at")
_COLUMN_TYPES = {
    "row_ord": pa.int64(),
    "content": pa.binary(),
    **dict.fromkeys(_TIMESTAMP_COLUMNS, pa.timestamp("us", "UTC")),
}


def make_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=timezone.utc)


def get_month_start(month_offset: int) -> date:
    """Return the first day of the month that is `month_offset` months after January 2023."""
    return date(2023 + month_offset // 12, month_offset % 12 + 1, 1)


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows using a source table's schema. Omitted columns are null, except non-nullable ones, which get defaults."""
    defaults = {
        "source_file": "delivery_202301.csv",
        **dict.fromkeys(_TIMESTAMP_COLUMNS, make_timestamp(1)),
    }
    records = [{"row_ord": index, **defaults, **row} for index, row in enumerate(rows)]
    schema = pa.schema(
        {
            column: _COLUMN_TYPES.get(column, pa.string())
            for column in COLUMNS[table_name]
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_file_rows(content_by_path: Mapping[str, str | bytes]) -> list[dict]:
    return [
        {
            "path": path,
            "content": content.encode() if isinstance(content, str) else content,
        }
        for path, content in content_by_path.items()
    ]


def write_landing_files(
    landing_dir: Path, content_by_path: Mapping[str, str | bytes]
) -> str:
    """Write files to a landing directory, overwriting any with the same name."""
    landing_dir.mkdir(exist_ok=True)
    for file in make_file_rows(content_by_path):
        (landing_dir / file["path"]).write_bytes(file["content"])
    return str(landing_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named DuckDB query against the tables in `data_dir` and return its rows."""
    return run_sql(data_dir, build_statement(query_name))


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def get_physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def rows_of(frame) -> list[dict]:
    return frame.toArrow().to_pylist()


def run_job(spark, job, data_dir: str) -> list[dict]:
    """Run a job and return its rows, asserting that every remaining scratch table is an input to the result."""
    with ScratchScope() as scope:
        result_df = job(spark, data_dir)
        leaked_tables = {
            Path(table).name for table in scope.tables
        } - get_input_path_names(result_df)
        assert not leaked_tables, "left scratch tables behind"
        return rows_of(result_df)


def capture_write_plans(spark, monkeypatch) -> list[str]:
    """Patch `DataFrame.write` and return a list that collects the physical plan of each subsequent write."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: plans.append(get_physical_plan(df)) or original_write.fget(df)
        ),
    )
    return plans


def collect_sorted_tuples(frame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _row_sort_key(row: Mapping) -> tuple:
    exact_key = [
        (1, value) if isinstance(value, (str, int, Decimal, date)) else (0, 0)
        for value in row.values()
    ]
    return exact_key, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance` and other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and actual_row[column] is not None:
                assert math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=tolerance
                ), (column, actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)
