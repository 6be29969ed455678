"""Tests that the mixing exponent satisfies its constraints and that sampling follows the source weights."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from rxlake.llm import mixing
from rxlake.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples

SOURCE_DOCUMENTS = {"web": 2400, "books": 500, "code": 150, None: 60}
MAX_DOC_LENGTH = 40


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [
        source for source, count in SOURCE_DOCUMENTS.items() for _ in range(count)
    ]
    return documents(
        spark,
        ["word " * rng.randint(1, MAX_DOC_LENGTH) for _ in sources],
        source=sources,
    )


def test_chooses_largest_exponent_that_meets_target_entropy():
    target_entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert choose_exponent({100: 1, 900: 1}, 1000, target_entropy, 99) == pytest.approx(
        0.5
    )
    assert choose_exponent({100: 1, 900: 1}, 1000, 0.3, 99) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    assert choose_exponent({100: 1, 900: 1}, 1000, 1.0, 2.5) == pytest.approx(0.5)
    with pytest.raises(ValueError, match="cannot be met"):
        choose_exponent({100: 1, 900: 1}, 3000, 1.0, 2.5)


def test_each_source_meets_token_quota_with_evenly_repeated_documents(docs):
    mixed_pdf = mix_sources(
        docs, budget_tokens=50_000, target_entropy=0.9, max_epochs=9, block_tokens=300
    ).toPandas()
    weights = mixed_pdf.groupby("source", dropna=False).source_weight.first()
    assert weights.sum() == pytest.approx(1) and -(
        weights * weights.map(math.log2)
    ).sum() == pytest.approx(0.9 * 2)
    for _, source_pdf in mixed_pdf.groupby("source", dropna=False):
        assert (
            abs(source_pdf.n_tokens.sum() - 50_000 * source_pdf.source_weight.iloc[0])
            <= MAX_DOC_LENGTH / 2 + 1
        )
        epoch_counts = source_pdf.groupby("doc_id").epoch.agg(["nunique", "size"])
        assert (
            epoch_counts["nunique"].equals(epoch_counts["size"])
            and epoch_counts["size"].max() - epoch_counts["size"].min() <= 1
        )
        assert source_pdf.n_tokens[source_pdf.position < 0.5].sum() == pytest.approx(
            source_pdf.n_tokens.sum() / 2, rel=0.1
        )
    assert (
        mixed_pdf.doc_id[mixed_pdf.source == "web"].is_unique
        and mixed_pdf.doc_id[mixed_pdf.source.isna()].nunique() == 60
    )


@pytest.mark.parametrize(("bits_per_search", "scale"), [(16, 1), (2, 1), (16, 10**5)])
def test_mix_matches_sequential_sampling_of_permuted_blocks(
    spark, docs, monkeypatch, bits_per_search, scale
):
    monkeypatch.setattr(mixing, "_BITS_PER_SEARCH", bits_per_search)
    token_count = col("n_chars") * scale
    budget = 300_000 * scale
    mixed_df = mix_sources(
        docs, budget_tokens=budget, tokens=token_count, block_tokens=1000, seed=3
    )
    weights = dict(mixed_df.select("source", "source_weight").distinct().collect())
    source_key_expr = "nvl('=' || source, 'null')"
    hashes_expr = f"transform(sequence(0, 4), e -> array(xxhash64(3, {source_key_expr}, e, 0), xxhash64(3, {source_key_expr}, e, 1))) AS hashes"
    rows = rows_of(
        docs.selectExpr("*", "xxhash64(3, doc_id, text) AS draw", hashes_expr)
    )
    expected = []
    for source, weight in weights.items():
        source_rows, remaining_tokens = [
            row for row in rows if row["source"] == source
        ], round(weight * budget)
        num_blocks = 2 ** round(
            math.log2(sum(row["n_chars"] for row in source_rows) * scale / 1000)
        )
        for epoch, (stride, offset) in enumerate(source_rows[0]["hashes"]):
            for row in sorted(
                source_rows,
                key=lambda row: (
                    (row["draw"] * (stride | 1) + offset) % num_blocks,
                    row["draw"],
                ),
            ):
                if row["n_chars"] * scale / 2 <= remaining_tokens:
                    expected.append((row["doc_id"], epoch))
                remaining_tokens -= row["n_chars"] * scale
    assert collect_sorted_tuples(mixed_df.select("doc_id", "epoch")) == sorted(expected)


def test_mix_is_deterministic_per_seed_and_uses_no_python_udfs(docs, like_a_cluster):
    def sample_mix(df, seed):
        return mix_sources(df, passes=0.5, seed=seed, block_tokens=300).select(
            "doc_id", "epoch", "position"
        )

    mixed_df = sample_mix(docs, 1)
    assert (
        collect_sorted_tuples(mixed_df)
        == collect_sorted_tuples(sample_mix(docs.repartition(5), 1))
        != collect_sorted_tuples(sample_mix(docs, 2))
    )
    assert not re.search(
        "Python|Pandas|MapInArrow|Broadcast",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_mix_avoids_shuffle_regardless_of_block_count(docs, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.rxlake.broadcastLimitBytes", "4096")
    mixed_df = mix_sources(docs, block_tokens=10)
    assert (
        "hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_full_epochs_contain_every_document_in_different_orders(spark):
    docs = documents(spark, ["two words"] * 200 + ["", None] * 20)
    mixed_pdf = (
        mix_sources(docs, passes=3, block_tokens=2)
        .toPandas()
        .sort_values(["position", "doc_id"])
    )
    epoch_orders = {tuple(ids) for _, ids in mixed_pdf.groupby("epoch").doc_id}
    assert len(epoch_orders) == 3 and all(
        sorted(order) == list(range(240)) for order in epoch_orders
    )
    assert (
        mixed_pdf.epoch.is_monotonic_increasing
        and mixed_pdf.position.between(0, 1).all()
    )


def test_edge_case_rows_are_sampled_with_their_source(spark):
    texts = [*make_edge_case_texts(random.Random(2)), "twice", "twice", None]
    docs = documents(
        spark, texts, [*range(7), None, None, 9], source=["web"] * 9 + ["wordless"]
    )
    rows = rows_of(
        mix_sources(with_conflicting_columns(docs, "epoch", "tokens"), passes=2)
    )
    assert sorted(row["epoch"] for row in rows if row["text"] == "twice") == [
        0,
        0,
        1,
        1,
    ]
    assert sum(row["n_tokens"] for row in rows) == 2 * 130_008 and {
        row["source"] for row in rows
    } == {"web"}
    assert_conflicting_columns_preserved(rows, "tokens")


def test_supports_custom_token_counts_and_empty_input(spark):
    assert (
        mix_sources(
            documents(spark, ["abcd"]), budget_tokens=12, tokens=col("n_chars")
        ).count()
        == 3
    )
    assert mix_sources(documents(spark, [])).collect() == []
