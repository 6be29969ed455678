"""Test token alignment against a pure Python reference that encodes full texts with the upstream tokenizers."""

import hashlib
import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxlake.llm.encoders import (
    SPACE_MARKER,
    Encoder,
    SpacePrefixedTexts,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
    read_model_file,
)
from rxlake.llm.token_alignment import (
    DEFAULT_BYTE_LEVEL_FILE,
    DEFAULT_PIECE_FILE,
    align_tokenizers,
    aligned_documents,
    parse_groups,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_texts,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, rows_of

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
EDGE_CASE_TEXTS = [
    " ",
    "trailing  ",
    "  1 leading",
    "<|endoftext|> <s></s> <unk> <0x41>",
    f"a literal {SPACE_MARKER} marker",
    "it's\n\n 'll \t x\N{NO-BREAK SPACE} \N{NO-BREAK SPACE}y",
    "x" + " " * 41 + "y",
    "naïve ﬁancé 1,234.50 東京 🧪",
]


@pytest.fixture(scope="module")
def vocabularies(spark):
    model_a, model_b = (
        read_model_file(spark, None, name)
        for name in (DEFAULT_BYTE_LEVEL_FILE, DEFAULT_PIECE_FILE)
    )
    return load_byte_level_vocabulary(model_a), load_sentencepiece_vocabulary(model_b)


@pytest.fixture(scope="module")
def encode_whole():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_BYTE_LEVEL_FILE}")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{DEFAULT_PIECE_FILE}"
    )
    return lambda text: (
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids,
        tokenizer_b.encode(text),
    )


@pytest.fixture(scope="module")
def align_plainly(vocabularies, encode_whole):
    byte_tables = [vocabulary.token_bytes.to_pylist() for vocabulary in vocabularies]

    def align_text(text):
        ids_a, ids_b = encode_whole(text or "")
        token_sequences = [
            [table[token_id] for token_id in ids]
            for table, ids in zip(byte_tables, (ids_a, ids_b))
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_sequences
        ):
            return [], [], [], []
        offsets_a, offsets_b = (
            [0, *accumulate(map(len, tokens))] for tokens in token_sequences
        )

        def get_overlapping_ids(ids, offsets, start, end):
            return ids[bisect_right(offsets, start) - 1 : bisect_left(offsets, end)]

        links = [
            (id_a, id_b)
            for id_a, span in zip(ids_a, pairwise(offsets_a))
            for id_b in get_overlapping_ids(ids_b, offsets_b, *span)
        ]
        spans = pairwise(sorted(set(offsets_a) & set(offsets_b)))
        return (
            ids_a,
            ids_b,
            [
                (
                    get_overlapping_ids(ids_a, offsets_a, *span),
                    get_overlapping_ids(ids_b, offsets_b, *span),
                )
                for span in spans
            ],
            links,
        )

    def align_texts(texts):
        alignments = [align_text(text) for text in texts]
        max_counts = Counter()
        counts = Counter(link for *_, links in alignments for link in links)
        for (_, id_b), count in counts.items():
            max_counts[id_b] = max(max_counts[id_b], count)
        rows = [
            dict(zip(MEASURES, map(len, (ids_a, ids_b, groups, links))))
            | {"n_best": sum(counts[link] == max_counts[link[1]] for link in links)}
            | {"count_sum": sum(counts[link] for link in links)}
            | {
                "groups": ";".join(
                    "|".join(",".join(map(str, side)) for side in group)
                    for group in groups
                )
            }
            for ids_a, ids_b, groups, links in alignments
        ]
        return rows, {
            (*pair, count, count == max_counts[pair[1]])
            for pair, count in counts.items()
        }

    return align_texts


@pytest.mark.parametrize("route", ["configure", "like_a_cluster"])
def test_alignment_matches_python_reference_on_edge_cases_and_duplicates(
    spark, request, vocabularies, align_plainly, route
):
    request.getfixturevalue(route)
    rng = random.Random(1)
    frequent_texts = ["a common text", f"a common {SPACE_MARKER}"]
    texts = [
        *make_edge_case_texts(rng),
        *EDGE_CASE_TEXTS * 2,
        *(random_prose(rng, 40) for _ in range(50)),
        *frequent_texts * 40,
        None,
        "",
    ]
    ids = [*range(len(texts) - 4), 0, 0, None, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "digest", "copies", "pair"
    ).repartition(3)
    alignment, (expected_rows, expected_pairs) = align_tokenizers(
        docs_df, *vocabularies
    ), align_plainly(texts)
    assert_conflicting_columns_preserved(
        rows_of(alignment.documents), "digest", "copies", "pair"
    )
    assert_same_rows(
        rows_of(alignment.documents.select("doc_id", *MEASURES, "groups")),
        [{"doc_id": doc_id} | row for doc_id, row in zip(ids, expected_rows)],
    )
    assert set(map(tuple, alignment.pair_counts.collect())) == expected_pairs
    assert (
        max(Counter(id_b for _, id_b, _, is_best in expected_pairs if is_best).values())
        > 1
    )
    assert [
        text
        for text, row in zip(EDGE_CASE_TEXTS, expected_rows[7:])
        if not row["n_links"]
    ] == [EDGE_CASE_TEXTS[4]]


def test_both_sides_of_group_decode_to_same_bytes(spark, vocabularies):
    alignment = align_tokenizers(
        documents(spark, [EDGE_CASE_TEXTS[-1], None]),
        *vocabularies,
        groups_as=parse_groups,
    )
    groups, null_text_groups = (
        row.groups for row in alignment.documents.orderBy("doc_id").collect()
    )
    bytes_a, bytes_b = (
        [
            b"".join(vocabulary.token_bytes.take(group[side]).to_pylist())
            for group in groups
        ]
        for side, vocabulary in zip("ab", vocabularies)
    )
    assert (
        bytes_a == bytes_b
        and b"".join(bytes_a).decode() == f" {EDGE_CASE_TEXTS[-1]}"
        and null_text_groups == []
    )


def test_each_distinct_text_is_tokenized_once(spark, vocabularies):
    vocab_a, vocab_b = vocabularies
    encoded_count = spark.sparkContext.accumulator(0)

    def make_counting_encoder():
        encode = vocab_a.start()
        return lambda texts: encoded_count.add(len(texts)) or encode(texts)

    docs_df = documents(spark, ["one text", "another"] * 100).repartition(8)
    assert (
        align_tokenizers(
            docs_df,
            vocab_a._replace(start=make_counting_encoder, wordwise=False),
            vocab_b,
        )
        .documents.filter("n_a > 0")
        .count()
        == 200
    )
    assert encoded_count.value == 2


def test_wordwise_encoding_matches_full_text_encoding(vocabularies, encode_whole):
    assert all(vocabulary.wordwise for vocabulary in vocabularies)
    encoders = [Encoder(vocabulary) for vocabulary in vocabularies]
    whitespace_edge_cases = map(chr, [0x0B, 0x1C, 0x85, 0xA0, 0x180E, 0x200B, 0x2028])
    fragments = st.sampled_from(
        [*"    \n\t\r.'1é東", *whitespace_edge_cases, "'s", "the", "<s>"]
    )
    text_strategy = st.lists(
        fragments | st.characters(codec="utf-8", exclude_characters=SPACE_MARKER),
        min_size=1,
    ).map("".join)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(
        st.lists(text_strategy, min_size=1, max_size=3),
        st.sampled_from([[], [f"a changed {SPACE_MARKER} word"]]),
    )
    def assert_encodings_match(texts, leading_texts):
        batch = SpacePrefixedTexts(pa.array([*leading_texts, *texts]))
        ids = zip(
            *(
                encoder.encode(batch)[len(leading_texts) :].to_pylist()
                for encoder in encoders
            )
        )
        assert list(ids) == [encode_whole(text) for text in texts]

    assert_encodings_match()


def test_handles_empty_input_and_unalignable_text(spark, vocabularies):
    assert (
        align_tokenizers(documents(spark, []), *vocabularies).documents.collect() == []
    )
    invalid_utf8_df = documents(spark, ["x"]).withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    alignment = align_tokenizers(
        invalid_utf8_df.union(documents(spark, [SPACE_MARKER])), *vocabularies
    )
    assert (
        alignment.documents.select(*MEASURES, "groups").collect()
        == [(0, 0, 0, 0, 0, 0, "")] * 2
    )
    assert alignment.pair_counts.collect() == []


def test_missing_tokenizer_dir_raises_actionable_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        read_model_file(spark, None, DEFAULT_PIECE_FILE)


def test_job_matches_python_reference(spark, sample_dir, align_plainly):
    docs = read_rows(sample_dir, "documents")
    expected = [
        {"doc_id": doc["doc_id"]} | row
        for doc, row in zip(docs, align_plainly([d["text"] for d in docs])[0])
    ]
    for row in expected:
        row["groups_sha256"] = (groups := row.pop("groups")) and hashlib.sha256(
            groups.encode()
        ).hexdigest()
    assert_same_rows(rows_of(aligned_documents(spark, sample_dir)), expected)
