"""DataFrame helpers for validating columns, parsing values and filling in missing groups."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct

from rxlake.errors import MissingColumnsError
from rxlake.sources.tables import create_small_df


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` listing any required columns that the DataFrame lacks."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def parse_or_drop(df: DataFrame, **parse_exprs: Column) -> DataFrame:
    """Set the named columns and drop rows in which any of them is null.

    The values pass through a single-element `explode` to block predicate pushdown. A plain filter would be pushed
    below the projection with its own copy of each expression, and every row would be parsed twice.
    """
    parsed_struct = struct(*(expr.alias(name) for name, expr in parse_exprs.items()))
    fields = {name: col(f"parsed.{name}") for name in parse_exprs}
    parsed_df = (
        df.withColumn("parsed", explode(array(parsed_struct)))
        .withColumns(fields)
        .drop("parsed")
    )
    return parsed_df.dropna(subset=list(parse_exprs))


def fill_missing_groups(
    summary_df: DataFrame,
    group_cols: Sequence[str],
    expected_groups: Iterable[Sequence[str]],
    count_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return a summary row for each expected tuple of the string `group_cols`, filling missing `count_cols` with 0."""
    expected_df = create_small_df(
        summary_df.sparkSession,
        expected_groups,
        ", ".join(f"{name} string" for name in group_cols),
    )
    return expected_df.join(summary_df, list(group_cols), "left").fillna(
        0, count_cols and list(count_cols)
    )
