"""Graph operators for links between codes. Both need a number of iterations logarithmic in the graph depth."""

import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    stack,
    struct,
    when,
)

from rxlake.operators.lookup import Lookup, estimate_size_in_bytes
from rxlake.sources.scratch import materialize_with_metrics, releases_scratch

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_BATCH = 500_000


@releases_scratch
def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve `source` -> `target` links, one per source, to their terminal nodes by pointer jumping.

    Returns `source`, `target`, `end` and `hops`; the last two are null where the path runs into a cycle. Each
    iteration doubles the length of the unresolved paths and resolves at least one if any can terminate, so an
    iteration that resolves none means that all remaining paths lead into cycles.
    """
    metric_exprs = {
        "finished": count_if("finished"),
        "walks": F.count("*"),
        "size": estimate_size_in_bytes(),
    }
    links, link_metrics = materialize_with_metrics(links, size=estimate_size_in_bytes())
    source_lookup = Lookup(
        links.select(col("source").alias("target"), lit(True).alias("goes_on")),
        ["target"],
        link_metrics["size"],
    )
    first_hop_df = source_lookup.attach(links).select(
        "source",
        "target",
        col("target").alias("end"),
        lit(1).cast("long").alias("hops"),
        col("goes_on").isNull().alias("finished"),
    )
    paths_df, metrics = materialize_with_metrics(first_hop_df, **metric_exprs)
    resolved_dfs, size_bytes = [], metrics["size"]
    while 0 < metrics["finished"] < metrics["walks"]:
        jumps_df = reduce(DataFrame.unionByName, [*resolved_dfs, paths_df]).select(
            col("source").alias("end"),
            struct("end", "hops", "finished").alias("onward"),
        )
        resolved_dfs.append(paths_df.where(col("finished")))
        extended_df = (
            Lookup(jumps_df, ["end"], size_bytes)
            .attach(paths_df.where(~col("finished")))
            .select(
                "source",
                "target",
                "onward.end",
                (col("hops") + col("onward.hops")).alias("hops"),
                "onward.finished",
            )
        )
        paths_df, metrics = materialize_with_metrics(extended_df, **metric_exprs)
        size_bytes = max(size_bytes, metrics["size"])
    return reduce(DataFrame.unionByName, [*resolved_dfs, paths_df]).select(
        "source",
        "target",
        when(col("finished"), col("end")).alias("end"),
        when(col("finished"), col("hops")).alias("hops"),
    )


@releases_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected string edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration partitions the edges by node, and every task contracts each of its local components into one
    root. Roots that share a node are linked in the next, smaller graph. Rebalancing splits the edges of a
    high-degree node across tasks, and each task processes edges in batches of bounded size.
    """
    levels = []
    for seed in count():
        endpoints = stack(lit(2), "a", "b", "b", "a").alias("a", "b")
        bidirectional_df = edges.select(endpoints).distinct().hint("rebalance", "a")
        sorted_df = bidirectional_df.sortWithinPartitions("a")
        local_roots_df = sorted_df.mapInPandas(
            partial(_merge_partition, seed=seed), "node string, root string"
        )
        roots_df = local_roots_df.groupBy("node").agg(
            array_sort(collect_set("root")).alias("roots")
        )
        level_df, metrics = materialize_with_metrics(
            roots_df, torn=count_if(size("roots") > 1)
        )
        levels.append(level_df.select("node", col("roots")[0].alias("component")))
        if not metrics["torn"]:
            break
        edges = level_df.select(
            col("roots")[0].alias("a"),
            explode(F.slice("roots", 2, size("roots"))).alias("b"),
        )

    labels_df = levels.pop()
    for child_labels_df in reversed(levels):
        parent_lookup = Lookup.measure(
            labels_df.select(
                col("node").alias("component"), col("component").alias("merged")
            ),
            ["component"],
        )
        labels_df = parent_lookup.attach(child_labels_df).select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels_df


def _merge_partition(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _merge_edges(pd.concat(buffer), seed)
            buffer = []
    if buffer:
        yield _merge_edges(pd.concat(buffer), seed)


def _merge_edges(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node to the root of its component within these edges: the member with the smallest seeded hash."""
    endpoint_ids, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    hash_order = np.argsort(pd.util.hash_array(nodes, hash_key=f"{seed:016d}"))
    nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[endpoint_ids].reshape(
        2, -1
    )
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
