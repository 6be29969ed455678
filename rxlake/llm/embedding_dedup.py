"""Embedding deduplication by exact cosine similarity, using tiled comparisons pruned along the principal axes."""

import logging
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    when,
)

from rxlake.llm.components import find_connected_components, merge_roots
from rxlake.llm.words import lengths_to_offsets
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import with_global_rank
from rxlake.sources import filesystem
from rxlake.sources.scratch import materialize, new_table_path, releases_scratch
from rxlake.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Upper bounds are accumulated in single precision. This per-term tolerance is several times the rounding error,
# so pruning never drops a pair whose exact cosine similarity meets the threshold.
_SIMILARITY_TOLERANCE = 2.0**-21
_STAGES = 4
_CHUNK_ROWS = 512
# A task needs about ten times a block's vector data size in memory.
_BLOCK_BYTES = 2**25
_TILES_PER_CORE, _MOST_TASKS_PER_CORE = 2, 32
# Dimensions beyond this limit are not rotated, because the rotation matrix grows quadratically.
_ROTATED_COMPONENTS = 2048

_BLOCK_COLUMNS = ["lead", "first", "copies", "vector"]
_TILE_RESULT_SCHEMA = "first long, links long, root long"


@releases_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    block_rows: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the id, `n_links`, `component_id` and `kept` for each row.

    Two vectors are linked if and only if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id.

    Exact duplicates are compared once, weighted by their count. Distinct vectors are sorted along the first principal
    axis into blocks of `block_rows`, and two blocks form a tile only if they are close enough on that axis. Within a
    tile, dot products are accumulated over the leading axes first. The remaining axes contribute at most the product
    of the two residual norms, so candidates that cannot reach the threshold are pruned early. A tile returns link
    counts and a spanning forest, never the pairs. The less the vectors concentrate on their leading axes, the closer
    the tile count gets to quadratic in the block count. By default blocks are as large as possible while keeping
    every core busy, up to 32 MiB. Block size does not affect the result.

    Each block is written once to the shared directory. Only the tiles' block ids are shuffled, and a task reads its
    two blocks directly. If PyArrow cannot open that directory, a warning is logged and the blocks are shuffled instead.

    Vectors that are null, empty, zero, or contain a null or non-finite element are never linked, nor are vectors of
    different lengths. Rows with a null id are not compared and are kept with a null component. Duplicate rows are
    linked to each other, and rows that share an id form one node whose link counts are summed. The axes are computed
    from vectors of the most common length, so an unusually long vector only costs its own size. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid = rows.filter(
        col("id").isNotNull() & exists("vector", lambda x: x != 0) & is_finite
    )
    distinct = materialize(
        valid.groupBy("vector").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
    )
    length_counts = distinct.groupBy(size("vector").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    axes = compute_principal_axes(
        distinct.select("vector").filter(size("vector") == length),
        min(length, _ROTATED_COMPONENTS),
    )
    block_rows = block_rows or _rows_per_block(
        count, length, vectors.sparkSession.sparkContext.defaultParallelism
    )
    matches = materialize(
        _compare_tiles(
            *_store_blocks(distinct, axes, block_rows, length), axes, threshold
        )
    )

    annotated = Lookup.measure(distinct.filter(col("copies") > 1), ["vector"]).attach(
        rows
    )
    annotated = annotated.select(
        "id",
        when(col("id").isNotNull(), coalesce("first", "id")).alias("first"),
        when(col("id").isNotNull(), col("copies") - 1).otherwise(0).alias("twins"),
    )
    edges = matches.select(col("first").alias("a"), col("root").alias("b")).unionByName(
        annotated.select(col("id").alias("a"), col("first").alias("b"))
    )
    degrees = Lookup.measure(
        matches.groupBy("first").agg(F.sum("links").alias("links")), ["first"]
    )
    return (
        degrees.attach(annotated)
        .join(find_connected_components(edges), "id", "left")
        .select(
            col("id").alias(id_column),
            (coalesce("links", lit(0)) + coalesce("twins", lit(0))).alias("n_links"),
            coalesce("component", "id").alias("component_id"),
            isnull("component").alias("kept"),
        )
    )


def compute_principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the principal axes of the normalised vectors in a single-column DataFrame.

    The axes are returned as matrix columns, in descending eigenvalue order. The vectors are not centred, because
    the transform must be a pure rotation to preserve cosine similarity.
    """
    sums = vectors.mapInArrow(
        partial(_second_moments, dimensions=dimensions), "cell long, total double"
    )
    cells = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.bincount(
        cells["cell"].to_numpy(), cells["total"].to_numpy(), dimensions**2
    )
    return np.linalg.eigh(moments.reshape(dimensions, dimensions))[1][:, ::-1].copy()


class VectorBlock:
    """Rescaled vectors of equal length, with precomputed factors for staged upper bounds on cosine similarity."""

    def __init__(self, vectors: pa.Array, axes: np.ndarray):
        self.values, self.norms = _as_matrix(vectors)
        leading, trailing = np.hsplit(self.values / self.norms[:, None], [len(axes)])
        rotated = np.hstack([leading @ axes[: leading.shape[1]], trailing])
        # Each stage adds its partial dot product and a bound for the remaining axes, and subtracts the previous bound.
        self.left_factors = []
        self.right_factors = []
        prev_norms = np.zeros(len(vectors))
        for start, end in pairwise(
            np.unique(np.linspace(0, rotated.shape[1], _STAGES + 1).astype(int))
        ):
            residual_norms = np.linalg.norm(rotated[:, end:], axis=1)
            for factors, correction in (
                (self.left_factors, prev_norms),
                (self.right_factors, -prev_norms),
            ):
                factors.append(
                    np.column_stack(
                        [rotated[:, start:end], residual_norms, correction]
                    ).astype(np.float32)
                )
            prev_norms = residual_norms
        self.slack = _SIMILARITY_TOLERANCE * sum(
            factors.shape[1] for factors in self.left_factors
        )

    def links(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the `rows` and `columns` left after pruning, and a mask of the pairs that meet `threshold`."""
        bound, cutoff = None, threshold - self.slack
        for left, right in zip(self.left_factors, self.right_factors):
            delta = left[rows] @ right[columns].T
            bound = delta if bound is None else bound + delta
            row_mask = bound.max(axis=1) >= cutoff
            if not row_mask.any():
                return rows[:0], columns[:0], np.zeros((0, 0), bool)
            bound = bound[row_mask]
            column_mask = bound.max(axis=0) >= cutoff
            rows = rows[row_mask]
            columns = columns[column_mask]
            bound = bound.compress(column_mask, axis=1)
        similarities = (
            self.values[rows]
            @ self.values[columns].T
            / np.outer(self.norms[rows], self.norms[columns])
        )
        return rows, columns, similarities >= threshold


def _rows_per_block(num_rows: int, dimensions: int, num_cores: int) -> int:
    num_blocks = ceil(sqrt(2 * _TILES_PER_CORE * num_cores))
    return max(min(ceil(num_rows / num_blocks), _BLOCK_BYTES // (8 * dimensions)), 1)


def _max_distance(threshold: float) -> float:
    """Return the maximum distance along any axis between two unit vectors that meet `threshold`."""
    return sqrt(2 - 2 * threshold + _SIMILARITY_TOLERANCE)


def _as_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a matrix and return it with its row norms.

    Each row is scaled by a power of two, which is exact and prevents overflow.
    """
    matrix = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _second_moments(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((dimensions, dimensions))
    for batch in batches:
        matrix, norms = _as_matrix(batch.column(0))
        normalised = matrix[:, :dimensions] / norms[:, None]
        total += normalised.T @ normalised
    cells = np.flatnonzero(np.tril(total))
    yield pa.record_batch({"cell": cells, "total": total.ravel()[cells]})


def _store_blocks(
    distinct: DataFrame, axes: np.ndarray, block_rows: int, modal_length: int
) -> tuple[DataFrame, str]:
    """Write the vectors to Parquet partitioned by `block`, and return the stored DataFrame and its path.

    The `lead` column holds each normalised vector's projection onto the first principal axis.
    """
    first_axis = axes[:, 0].copy()

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        projections = np.zeros(len(vectors))
        for length in np.unique(lengths):
            matrix, norms = _as_matrix(vectors.filter(lengths == length))
            projections[lengths == length] = (
                matrix[:, : len(first_axis)] @ first_axis[:length] / norms
            )
        return pa.array(projections)

    projected = distinct.withColumns(
        {"length": size("vector"), "lead": project_onto_first_axis("vector")}
    )
    ranked = with_global_rank(projected, ["length", "lead", "first"], "rank")
    # Longer vectors get fewer rows per block. Offsetting the id by the length keeps lengths in separate blocks.
    rows_per_block = F.ceil(
        lit(block_rows * modal_length) / greatest("length", lit(modal_length))
    )
    block_id = col("length") + floor((col("rank") - 1) / rows_per_block)
    blocks = ranked.select(*_BLOCK_COLUMNS, "length", block_id.alias("block"))
    path = new_table_path(ranked.sparkSession)
    blocks.write.partitionBy("block").parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path), path


def _tiles(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs (`low`, `high`) that may contain a match, distributed evenly across partitions."""
    # Projections lie in [-1, 1], so this offset puts vectors of different lengths too far apart to be paired.
    position = 4.0 * col("length") + col("lead")
    extents = (
        blocks.groupBy("block")
        .agg(F.min(position), F.max(position))
        .toArrow()
        .sort_by("block")
    )
    block_ids, starts, ends = (column.to_numpy() for column in extents.columns)
    last_block_ids = block_ids[
        np.searchsorted(starts, ends + _max_distance(threshold)) - 1
    ]
    spark = blocks.sparkSession
    offsets = lengths_to_offsets(last_block_ids - block_ids + 1)
    ranges = create_small_df(
        spark,
        zip(block_ids, last_block_ids, offsets),
        "low long, last long, first_tile long",
    )
    tiles = ranges.withColumn("high", explode(sequence("low", "last")))
    num_partitions = int(
        np.clip(
            offsets[-1], 1, _MOST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    )
    partition_id = (col("first_tile") + col("high") - col("low")) % num_partitions
    return tiles.repartitionById(num_partitions, partition_id.cast("int")).select(
        "low", "high"
    )


def _make_block_reader(
    spark: SparkSession, blocks_dir: str
) -> Callable[[int], pa.Table] | None:
    """Return a function that reads a stored block inside a task, or None if PyArrow cannot open the directory."""
    uri = filesystem.as_uri(spark, filesystem.qualify_path(spark, blocks_dir))
    try:
        fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        fs.get_file_info(FileSelector(path))
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "tasks cannot read %s, so each block is shuffled to all its tiles: %s",
            blocks_dir,
            error,
        )
        return None
    return lambda block_id: pq.read_table(
        f"{path}/block={block_id}", filesystem=fs, use_threads=False
    )


def _compare_tiles(
    blocks: DataFrame, blocks_dir: str, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Run `_compare_tile` on every candidate tile and return the combined results."""
    tiles = _tiles(blocks, threshold)
    read_block = _make_block_reader(blocks.sparkSession, blocks_dir)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, axes, threshold)

    def load_block(**block_ids: int) -> pa.Table:
        vectors = read_block(block_ids["block"])
        id_columns = {
            name: np.full(len(vectors), block_id)
            for name, block_id in block_ids.items()
        }
        return pa.table(id_columns | {name: vectors[name] for name in _BLOCK_COLUMNS})

    def read_and_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            yield from compare(
                pa.concat_tables(
                    load_block(block=block, **tile) for block in set(tile.values())
                )
            ).to_batches()

    if read_block:
        return tiles.mapInArrow(read_and_compare, _TILE_RESULT_SCHEMA)
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    tile_vectors = Lookup.measure(tile_blocks, ["block"], common_keys=False).attach(
        blocks, "inner"
    )
    return tile_vectors.groupBy("low", "high").applyInArrow(
        compare, _TILE_RESULT_SCHEMA
    )


def _iter_candidate_subtiles(
    tile: pa.Table, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices for each subtile of a sorted tile within `max_distance` on the first axis."""
    block_ids = tile["block"].to_numpy()
    projections = tile["lead"].to_numpy()
    row_chunks, column_chunks = (
        np.split(indices, np.arange(_CHUNK_ROWS, len(indices), _CHUNK_ROWS))
        for indices in (
            np.flatnonzero(block_ids == tile[name][0].as_py())
            for name in ("low", "high")
        )
    )
    for rows, columns in product(filter(len, row_chunks), filter(len, column_chunks)):
        if (
            columns[-1] > rows[0]
            and projections[columns[0]] - projections[rows[-1]] <= max_distance
        ):
            yield rows, columns


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return the number of linked rows and the union-find root for each vector with a match in this tile."""
    tile = tile.sort_by([("block", "ascending"), ("lead", "ascending")])
    ids = tile["first"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    block = VectorBlock(tile["vector"].combine_chunks(), axes)
    degrees = np.zeros_like(ids)
    roots = np.arange(len(ids))
    # Each merge scans all roots, so buffer edges between trees until there are as many edges as vectors.
    edge_buffer = np.empty((2, len(ids) + _CHUNK_ROWS**2), np.int64)
    num_edges = 0
    for subtile in _iter_candidate_subtiles(tile, _max_distance(threshold)):
        rows, columns, is_linked = block.links(*subtile, threshold)
        is_linked &= rows[:, None] < columns
        degrees[rows] += is_linked @ copy_counts[columns]
        degrees[columns] += copy_counts[rows] @ is_linked
        src, dst = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
        edge_buffer[:, num_edges : num_edges + len(src)] = rows[src], columns[dst]
        num_edges += len(src)
        if num_edges >= len(ids):
            merge_roots(roots, *edge_buffer[:, :num_edges])
            num_edges = 0
    merge_roots(roots, *edge_buffer[:, :num_edges])
    has_links = degrees > 0
    return pa.table(
        {
            "first": ids[has_links],
            "links": degrees[has_links],
            "root": ids[roots[has_links]],
        }
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's number of cosine similarity matches and its near-duplicate group."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_duplicate_vectors(vectors, threshold)
