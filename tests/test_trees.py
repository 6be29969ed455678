"""Tests for tree ensemble training utilities, including deterministic summation across partitions."""

from dataclasses import replace

import numpy as np
import pytest

from rxlake.operators import training as layout
from rxlake.operators.training import TrainingSet, sum_in_order
from rxlake.sources.scratch import materialize
from rxlake.sources.tables import create_small_df

FEATURES = ["x", "noise"]


def make_training_set(spark, seed, label_fn, num_rows=600):
    x, noise = np.random.default_rng(seed).uniform(-1, 1, (2, num_rows))
    rows = zip(
        range(seed * num_rows, (seed + 1) * num_rows), x, noise, label_fn(x), 1 + x**2
    )
    schema = "id long, x double, noise double, label double, weight double"
    return TrainingSet(
        materialize(create_small_df(spark, rows, schema).coalesce(1)), ["id"]
    )


def test_sum_in_order_uses_deterministic_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(layout, "FAN_IN", 3)
    partition_sums = (
        np.random.default_rng(1).normal(size=(11, 40_000))
        * 10.0 ** np.arange(11)[::-1, None]
    )
    total = sum_in_order(
        spark.range(11, numPartitions=11),
        11,
        lambda batch: partition_sums[batch["id"][0].as_py()],
        40_000,
    )
    level_sums = list(partition_sums)
    while len(level_sums) > 1:
        level_sums = [
            sum(level_sums[start : start + 3]) for start in range(0, len(level_sums), 3)
        ]
    assert (total == level_sums[0]).all() and (total != sum(partition_sums)).any()
