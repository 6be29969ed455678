"""Connected components of a graph of integer ids, each labelled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    least,
    size,
)

from rxlake.sources.scratch import materialize_with_metrics

_LINKS_AT_ONCE = 500_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given undirected edges `a`, `b`, return each non-root `id` with its component's minimum id as `component`.

    In each iteration, tasks merge their edges into stars around local minima. If a node has several parents, they
    are attached to the smallest, then every node is repointed to its grandparent. These are the small-star and
    large-star steps of Kiveris et al. (2014): the edge count never grows, and the number of iterations is logarithmic
    in component size. Edges are partitioned by their larger endpoint, so the centre of a large star is not a hot key.
    The parent join uses materialized tables, so adaptive query execution can split skewed partitions.
    """
    links = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    while True:
        stars = links.hint("rebalance", "a").mapInArrow(
            _merge_into_stars, "a long, b long"
        )
        # A node has at most one parent from each batch of edges.
        grouped = stars.groupBy("a").agg(array_sort(collect_set("b")).alias("parents"))
        parents, metrics = materialize_with_metrics(
            grouped, torn=count_if(size("parents") > 1)
        )
        node_and_other_parents = concat(
            array("a"), F.slice("parents", 2, size("parents"))
        )
        relinked = parents.select(
            explode(node_and_other_parents).alias("a"), col("parents")[0].alias("b")
        )
        joined = relinked.join(
            parents.select(col("a").alias("b"), col("parents")[0].alias("above")),
            "b",
            "left",
        )
        if not metrics["torn"] and joined.filter(col("above").isNotNull()).isEmpty():
            return relinked.toDF("id", "component")
        links = joined.select("a", coalesce("above", "b").alias("b"))


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges `a`, `b` into the union-find array `roots` in place. Each root is its component's minimum node."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    merge_roots(roots, *endpoint_indices.reshape(2, -1))
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_AT_ONCE:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)
