"""Test that shards are balanced by bytes and have contiguous slots, regardless of row sizes and duplicates."""

import random
from itertools import accumulate

import pytest

from rxlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples

HOT_TEXT = "a third of all rows " * 5


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [f"{i}" + "é" * int(rng.lognormvariate(3, 0.8)) for i in range(7000)]
    return documents(spark, [*texts, *texts[:1000], *[HOT_TEXT] * 4000])


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_shards_are_balanced_and_only_oversized_groups_are_split(docs):
    sharded_pdf = assign_shards(docs, 12).toPandas()
    assert sorted(sharded_pdf.doc_id) == list(range(12_000))
    assert list(sharded_pdf["size"]) == [
        len(text.encode()) + 16 for text in sharded_pdf.text
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(12))
        and (shard_sizes / shard_sizes.mean()).between(0.98, 1.02).all()
    )
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(shards_per_text.index[shards_per_text > 1]) == [HOT_TEXT]
    assert_contiguous_slots(sharded_pdf)


@pytest.mark.parametrize("max_range_bytes", [2**30, 300])
def test_shards_are_balanced_without_splitting_groups_that_fit(spark, max_range_bytes):
    duplicate_texts = [
        f"group {group_size:8}"
        for group_size in (30, 60, 150, 400, 700, 900)
        for _ in range(group_size)
    ]
    docs_df = documents(
        spark, [*duplicate_texts, *(f"alone {i:8}" for i in range(7760))]
    )
    sharded_pdf = assign_shards(docs_df, 10, max_range_bytes=max_range_bytes).toPandas()
    assert (
        sharded_pdf.groupby("text").shard.nunique().max() == 1
        and sharded_pdf.groupby("shard").size().between(980, 1020).all()
    )
    assert_contiguous_slots(sharded_pdf)


def test_shards_match_global_sort_except_near_boundaries(spark):
    docs_df = documents(spark, [f"{i} " * (1 + i % 7) for i in range(4000)])
    rows = rows_of(assign_shards(docs_df.selectExpr("*", "xxhash64(text) AS hash"), 5))
    rows.sort(key=lambda row: row["hash"] % 2**64)
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    end_offsets = list(accumulate(row["size"] for row in rows))
    assert all(
        -0.02 < 5 * offset / end_offsets[-1] - row["shard"] < 1.02
        for row, offset in zip(rows, end_offsets)
    )


def test_assignments_are_independent_of_input_partitioning(docs):
    assignments = (
        assign_shards(df, 5).select("doc_id", "shard", "slot")
        for df in (docs, docs.repartition(7))
    )
    assert collect_sorted_tuples(next(assignments)) == collect_sorted_tuples(
        next(assignments)
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    texts = [*make_edge_case_texts(random.Random(2)), *["same"] * 6]
    assignments = assign_shards(
        with_conflicting_columns(
            documents(spark, texts, [*range(7), *[7, None] * 3]), "shard", "size"
        ),
        40,
    )
    assert_conflicting_columns_preserved(rows_of(assignments))
    assignments = assignments.select("text", "size", "shard", "slot").toPandas()
    assert len(assignments) == len(texts) and assignments.shard.between(0, 39).all()
    assert list(assignments["size"][assignments.text.isna()]) == [16]
    assert_contiguous_slots(assignments)
    assert assign_shards(documents(spark, []), 40).collect() == []


def test_shards_are_written_in_slot_order(spark, docs, tmp_path):
    write_shards(assign_shards(docs, 3), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert (
        slots == list(range(len(slots)))
        and spark.read.parquet(f"{tmp_path}/shards").count() == 12_000
    )
