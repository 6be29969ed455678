"""Helpers for adding columns to documents, using vectorized functions on size-limited Arrow slices or lookup joins."""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlake.llm.words import lengths_to_offsets
from rxlake.operators.lookup import Lookup

# Intermediate arrays take tens of times as much memory as a slice's text.
SLICE_BYTES = 2**19
SLICE_ROWS = 512

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * SLICE_BYTES

Arrays = Mapping[str, np.ndarray | pa.Array]


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"working_{uuid.uuid4().hex}"


def slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices limited by text size and row count.

    The first column must be the text. A row whose text exceeds `max_bytes` gets its own slice.
    """
    offsets = lengths_to_offsets(
        pc.binary_length(batch.column(0)).fill_null(0).to_numpy()
    )
    start = 0
    while start < batch.num_rows:
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield batch.slice(start, num_rows)
        start += num_rows


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few slices, unless the session already sets a limit.

    Each batch has several off-heap copies: in Arrow vectors, the send buffer and the Python worker. At Spark's
    default of 64 MiB, this adds hundreds of megabytes per executor. The setting cannot be restored afterwards
    because plans are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [arrays[name] for name in schema.names], names=schema.names
    ).cast(schema)


def map_slices(
    rows: DataFrame, compute: Callable[..., Arrays], schema: str, **limits: int
) -> DataFrame:
    """Apply `compute` to each slice's columns, producing any number of rows. The first column must be the text."""
    _limit_arrow_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch, **limits):
                yield _to_record_batch(compute(*batch_slice.columns), arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def with_computed(
    rows: DataFrame,
    compute: Callable[..., Arrays],
    schema: str,
    *inputs: Column,
    **limits: int,
) -> DataFrame:
    """Add columns by applying `compute` to slices of `inputs`.

    The first input must be the text, and each output array must have one value per row.
    """
    _limit_arrow_batches(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slices(
                pa.RecordBatch.from_struct_array(batch), **limits
            ):
                yield _to_record_batch(
                    compute(*batch_slice.columns), arrow_schema
                ).to_struct_array()

    # Mark as nondeterministic so that pushdown of a later filter on a result column cannot evaluate the UDF twice.
    compute_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    input_struct = F.struct(
        *(col.alias(f"input_{index}") for index, col in enumerate(inputs))
    )
    result_col = temp_column_name()
    return flatten_struct(
        rows.withColumn(result_col, compute_udf(input_struct)), result_col
    )


def flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    return rows.withColumns(
        {name: F.col(struct)[name] for name in rows.schema[struct].dataType.names}
    ).drop(struct)


def apply_preserving_columns(
    rows: DataFrame, operator: Callable[[DataFrame], DataFrame], *exposed: str
) -> DataFrame:
    """Apply `operator` and return only the original columns. It can only read or overwrite the `exposed` columns."""
    aliases = {
        name: name if name in exposed else temp_column_name() for name in rows.columns
    }
    return (
        operator(rows.toDF(*aliases.values())).select(*aliases.values()).toDF(*aliases)
    )


def rename_conflicting_columns(
    rows: DataFrame, output_columns: Collection[str]
) -> DataFrame:
    """Prefix columns whose lowercased name is in `output_columns` with `input_`, repeating until the name is unique."""
    used_names = {name.lower() for name in (*rows.columns, *output_columns)}

    def make_unique(name: str) -> str:
        return make_unique(f"input_{name}") if name.lower() in used_names else name

    return rows.toDF(
        *(
            make_unique(name) if name.lower() in output_columns else name
            for name in rows.columns
        )
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    output_col: str,
    *,
    common_keys: bool = False,
    **keys: Column,
) -> DataFrame:
    """Left join `table`, adding the matching row as the struct column `output_col` (null if unmatched).

    `keys` maps column names in `table` to join expressions on `rows`. `table` is materialized and broadcast if it
    is small. Otherwise both sides are shuffled, with salting if `common_keys` indicates possible skew. Column names
    in `rows` and `table` never conflict.
    """
    aliases = {name: temp_column_name() for name in keys}
    values = F.struct(*(name for name in table.columns if name not in keys))
    lookup_df = table.select(
        *(F.col(name).alias(alias) for name, alias in aliases.items()),
        values.alias(output_col),
    )
    lookup = Lookup.measure(lookup_df, list(aliases.values()), common_keys)
    return lookup.attach(
        rows.withColumns({aliases[name]: key for name, key in keys.items()})
    ).drop(*aliases.values())


def with_duplicate_stats(rows: DataFrame, key: str) -> DataFrame:
    """Add `first` (minimum `id`) and `copies` (row count) for each group of rows sharing a `key`."""
    group_stats = rows.groupBy(key).agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    joined = Lookup.measure(group_stats.where(F.col("copies") > 1), [key]).attach(rows)
    return joined.withColumns(
        {"first": coalesce("first", "id"), "copies": coalesce("copies", lit(1))}
    )
