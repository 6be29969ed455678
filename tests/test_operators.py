"""Tests comparing the generic operators with pure Python results on data spread across many partitions."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc

from rxlake.errors import MissingColumnsError
from rxlake.operators import profiling
from rxlake.operators.frames import require_columns
from rxlake.operators.graph import connected_components, follow_chains
from rxlake.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from rxlake.operators.ordering import (
    Distribution,
    first_per_key,
    last_per_key,
    top_rows,
    with_global_rank,
)
from rxlake.sources.tables import create_small_df
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_deduplication_preserves_nulls_in_selected_row(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, "z")]
    df = create_small_df(spark, rows, "k string, n int, v string")
    assert collect_sorted_tuples(first_per_key(df, ["k"], "n", keep=["v"])) == [
        (None, "y"),
        ("a", None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["k"], "n")) == [
        (None, 4, "z"),
        ("a", 2, "x"),
    ]


def test_top_rows_overall_and_per_group(spark):
    df = spark.range(10).selectExpr("id % 2 AS half", "id")
    assert collect_sorted_tuples(top_rows(df, [desc("id")], 2, "place")) == [
        (0, 8, 2),
        (1, 9, 1),
    ]
    assert collect_sorted_tuples(top_rows(df, ["id"], 1, "place", per=["half"])) == [
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="the list lacks required columns: a, b"
    ):
        require_columns(spark.range(1), ["a", "ID", "b"], "the list")


@pytest.mark.parametrize(
    ("limit", "strategy"), [("0", "SortMergeJoin"), ("10000", "BroadcastHashJoin")]
)
def test_lookup_is_broadcast_only_below_threshold(spark, configure, limit, strategy):
    configure(BROADCAST_LIMIT_SETTING, limit)
    df = spark.range(0, 90, numPartitions=9).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'cold' END AS k"
    )
    joined_df = Lookup.measure(
        create_small_df(spark, [("hot", 1), ("unused", 2)], "k string, v int"), ["k"]
    ).attach(df)
    assert Counter(collect_sorted_tuples(joined_df)) == {
        ("hot", 1): 30,
        ("cold", None): 30,
        (None, None): 30,
    }
    assert strategy in joined_df._jdf.queryExecution().executedPlan().toString()


def test_global_rank_is_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id * 7 % 5 AS score")
    ranked_rows = (
        with_global_rank(df, [desc("score"), "id"], "place").orderBy("place").collect()
    )
    assert [row.id for row in ranked_rows] == sorted(
        range(500), key=lambda row_id: (-(row_id * 7 % 5), row_id)
    )
    assert [row.place for row in ranked_rows] == list(range(1, 501))


def test_quantiles_are_exact_for_skewed_groups_and_values(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.random() for _ in range(900)] + [0.5] * 400,
        "one": [3.0],
        "two": [1.0, 2.0],
    }
    groups |= {
        f"g{size}": [float(rng.randrange(9)) for _ in range(size)]
        for size in range(3, 30)
    }
    df = create_small_df(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, value double",
    )
    probabilities = {
        f"q{percent}": str(percent / 100) for percent in (0, 13, 25, 50, 75, 100)
    }
    actual = (
        Distribution(profiling.value_counts(df, ["g"]), ["g"])
        .quantiles(probabilities)
        .collect()
    )
    assert len(actual) == len(groups)
    for name, count, *quantiles in actual:
        assert count == len(groups[name])
        assert quantiles == pytest.approx(
            np.quantile(groups[name], [float(q) for q in probabilities.values()]),
            abs=1e-12,
        )


def test_outliers_are_strictly_outside_exact_iqr_bounds(spark):
    epsilon = Decimal("0.000001")
    groups = {
        "flat": [0, 0, 0, 0, 1],
        "on_fence": [0, 1, 2, 3, 6],
        "tiny": [0, 0, 0, epsilon],
    }
    rows = [(name, Decimal(x)) for name, values in groups.items() for x in values]
    counts_df = profiling.value_counts(
        create_small_df(spark, rows, "g string, value decimal(38,6)"), ["g"]
    )
    profile_df = profiling.quartile_profile(counts_df, ["g"]).select(
        "g", "upper_bound", "outlier_count"
    )
    assert collect_sorted_tuples(profile_df) == [
        ("flat", 0.0, 1),
        ("on_fence", 6.0, 0),
        ("tiny", 6.25e-7, 1),
    ]


def test_duplicate_counts_treat_nulls_as_equal_but_distinct_from_empty_strings(spark):
    df = create_small_df(spark, [("a", None)] * 3 + [("a", "")], "k string, v string")
    assert profiling.profile_data_quality(df, [], ["k"]).first().asDict() == {
        "row_count": 4,
        "duplicate_rows": 2,
        "duplicate_keys": 3,
        "columns_with_missing": 1,
    }


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    star_edges = [(f"s{leaf}", "c68") for leaf in range(50)]
    cycle_edges = [("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x"), ("self", "self")]
    resolved_df = follow_chains(
        create_small_df(
            spark,
            chain_edges + star_edges + cycle_edges,
            "source string, target string",
        )
    )
    assert collect_sorted_tuples(resolved_df) == sorted(
        [(*edge, "c70", 70 - i) for i, edge in enumerate(chain_edges)]
        + [(*edge, "c70", 3) for edge in star_edges]
        + [(*edge, None, None) for edge in cycle_edges]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"p{i}", f"p{i + 1}") for i in range(200)] + [
        ("hub", f"leaf{n}") for n in range(200)
    ]
    edges += [
        (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)
    ] + [("alone", "alone")]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    labels = connected_components(
        create_small_df(spark, edges * 2, "a string, b string")
    ).collect()
    assert sorted(node for node, _ in labels) == sorted(expected)
    assert all(component in expected[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(set(expected.values()))
