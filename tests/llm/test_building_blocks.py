"""Tests for word tokenization, Arrow batch slicing and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from rxlake.llm import components
from rxlake.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    map_slices,
    slices,
    with_computed,
)
from rxlake.llm.words import Words
from rxlake.sources.tables import create_small_df
from tests.llm.corpus import (
    HASH_COLLISION_WORDS,
    reference_connected_components,
    split_on_whitespace,
)


def decode_words(words: Words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaab\x00é東 \t\n\v\x1c\x85"), min_size=2))
def test_words_match_regex_tokenizer_and_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    expected = [word for text in texts[1:] for word in split_on_whitespace(text)]
    assert decode_words(words) == expected
    assert list(words.counts) == [len(split_on_whitespace(text)) for text in texts[1:]]
    assert (
        len(set(expected))
        == len(set(words.names()))
        == len(set(zip(expected, words.names())))
    )


def test_word_ids_and_digests_distinguish_hash_collisions():
    words = Words(
        pa.array(
            [
                f"{HASH_COLLISION_WORDS[0]} a",
                f"{HASH_COLLISION_WORDS[1]} a",
                f"{HASH_COLLISION_WORDS[0]}\n\ta ",
            ]
        )
    )
    assert len(set(words.names())) == 2 and list(words.numbers()) == [0, 1, 2, 1, 0, 1]
    first, second, third = words.digests(words.bounds[:-1], words.bounds[1:])
    assert first == third != second


def test_letter_tokenizer_lowercases_and_strips_unicode_punctuation():
    assert decode_words(Words.of_letters(pa.array(["“ÉTÉ”—d'or, 42x 東京。"]))) == [
        "été",
        "d",
        "or",
        "x",
        "東京",
    ]


def test_slices_respect_size_limits_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": ["ab", None, "cde", "a very long text", "", "", "", "", "f"]}
    )
    assert [
        batch_slice["text"].to_pylist()
        for batch_slice in slices(batch, max_bytes=5, max_rows=3)
    ] == [
        ["ab", None, "cde"],
        ["a very long text"],
        ["", "", ""],
        ["", "f"],
    ]


@pytest.mark.parametrize("own_limit", [None, 2**18])
@pytest.mark.parametrize(
    "apply, inputs", [(map_slices, ()), (with_computed, ("text",))]
)
def test_workers_receive_untruncated_texts_in_bounded_batches(
    spark, configure, apply, inputs, own_limit
):
    def measure_sizes(texts):
        return {
            "length": pa.array(map(len, texts.to_pylist())),
            "batch": [texts.buffers()[2].size] * len(texts),
        }

    configure(ARROW_BATCH_SETTING, str(own_limit or 1))
    if own_limit is None:
        spark.conf.unset(ARROW_BATCH_SETTING)
    texts_df = spark.range(100, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    rows = (
        apply(texts_df, measure_sizes, "length long, batch long", *map(col, inputs))
        .select("length", "batch")
        .collect()
    )
    assert [row.length for row in rows] == [100_000] * 100
    assert max(row.batch for row in rows) <= (own_limit or ARROW_BATCH_BYTES) + 100_000


@pytest.mark.parametrize("links_at_once", [7, 500_000])
def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, like_a_cluster, configure, monkeypatch, links_at_once
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", links_at_once)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(100, 140), 40)
    edges = [
        *((node, node + 1) for node in range(-20, 20)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**62, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)),
        (7000, 7000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = components.find_connected_components(
        create_small_df(spark, [*edges, *edges, (None, 1)], "a long, b long")
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
