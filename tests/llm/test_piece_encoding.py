"""Test encoding and decoding parity between the rebuilt tokenizer and SentencePiece."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rxlake.llm import piece_encoding
from rxlake.llm.piece_encoding import (
    SPACE_MARKER,
    ParityError,
    PieceCodec,
    WordwiseEncoder,
    decode_ids,
    encode_texts,
    load_codec,
    parse_model,
)
from rxlake.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    *"abcé🧪ﬁ\n\t",
    " ",
    " " * 7,
    "<s>",
    "<0x41>",
    SPACE_MARKER,
    "the",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


def make_unigram_model(byte_fallback: bool, normalize: bool) -> ModelProto:
    """Build a synthetic unigram model whose highest-scoring segmentation differs from the greedy one."""
    proto = ModelProto()
    piece_types = ModelProto.SentencePiece
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        byte_fallback,
    )
    if normalize:
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        proto.normalizer_spec.MergeFromString(normalizer.serialized_normalizer_spec())
    proto.normalizer_spec.remove_extra_whitespaces = normalize
    proto.normalizer_spec.add_dummy_prefix = (
        proto.normalizer_spec.escape_whitespaces
    ) = True
    proto.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    proto.pieces.add(piece="<s>", type=piece_types.CONTROL)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    pieces = [
        SPACE_MARKER,
        f"{SPACE_MARKER}a",
        "bc",
        f"{SPACE_MARKER}the",
        "fi",
        *"abc<>0123456789xABCDEFsthe",
        f"{SPACE_MARKER}ab",
    ]
    for rank, piece in enumerate(pieces):
        proto.pieces.add(piece=piece, score=-((rank + 2) ** 0.5))
    return proto


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark)


@pytest.fixture(scope="module")
def unigram_codecs():
    return [
        parse_model(make_unigram_model(fallback, False).SerializeToString())
        for fallback in (True, False)
    ]


def assert_parity(codec, text):
    (ids,) = codec.encode([text])
    assert ids == codec.original.encode(text)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        codec.original.decode(ids)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_bpe_and_unigram_models_match_sentencepiece(codec, unigram_codecs, text):
    for piece_codec in (codec, *unigram_codecs):
        assert_parity(piece_codec, text)


def test_loads_normalizer_and_scores_from_model_file(spark, tmp_path):
    (tmp_path / "own.model").write_bytes(
        make_unigram_model(True, True).SerializeToString()
    )
    custom_codec = load_codec(spark, f"{tmp_path}/own.model")
    text = "  abc\n\nﬁé "
    assert custom_codec.original.id_to_piece(custom_codec.encode([text])[0]) == [
        f"{SPACE_MARKER}a",
        "bc",
        SPACE_MARKER,
        "fi",
        "<0xC3>",
        "<0xA9>",
    ]
    assert_parity(custom_codec, text)


def test_unsupported_model_raises_parity_error():
    proto = make_unigram_model(True, False)
    proto.trainer_spec.treat_whitespace_as_suffix = True
    with pytest.raises(ParityError):
        parse_model(proto.SerializeToString())


def test_strict_mode_fails_on_parity_mismatch(spark, unigram_codecs):
    mismatched_codec = replace(unigram_codecs[0], original=unigram_codecs[1].original)
    docs_df = documents(spark, ["abc"])
    assert not encode_texts(docs_df, mismatched_codec).first().parity
    with pytest.raises(Exception, match="encodes 'abc' differently"):
        encode_texts(docs_df, mismatched_codec, strict=True).collect()


def test_duplicate_texts_in_batch_are_encoded_once(codec, monkeypatch):
    inputs, original_encode = [], PieceCodec.encode
    monkeypatch.setattr(
        PieceCodec,
        "encode",
        lambda self, texts: inputs.extend(texts) or original_encode(self, texts),
    )
    encoded = piece_encoding._encode(
        pa.array(["a b", "a b", None, "c", "a b"]), codec, strict=True, threads=1
    )
    assert inputs == ["a b", "", "c"] and encoded["n_tokens"].to_pylist() == [
        2,
        2,
        0,
        1,
        2,
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.none() | TEXTS, max_size=4), max_size=4),
    st.sampled_from([0, 200, 2**20]),
)
def test_wordwise_encoding_matches_full_text_encoding(codec, batches, memory_bytes):
    encoder = WordwiseEncoder(codec, memory_bytes)
    for texts in batches:
        expected = [
            None if text is None else codec.original.encode(text) for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize(
    ("memory_bytes", "segmented"), [(2**20, " a b c"), (0, " a b c a")]
)
def test_word_is_reencoded_only_after_cache_eviction(
    codec, monkeypatch, memory_bytes, segmented
):
    inputs, original_encode = [], PieceCodec.encode
    monkeypatch.setattr(
        PieceCodec,
        "encode",
        lambda self, texts: inputs.extend(texts) or original_encode(self, texts),
    )
    encoder = WordwiseEncoder(codec, memory_bytes)
    for text in ("a b a", "b c", "c a"):
        encoder.encode(pa.array([text]))
    assert "".join(inputs) == segmented


def test_multiword_pieces_disable_wordwise_encoding(spark, codec, unigram_codecs):
    proto = ModelProto.FromString(codec.original.serialized_model_proto())
    proto.pieces.add(piece=f"{SPACE_MARKER}of{SPACE_MARKER}the", score=0)
    multiword_codec = parse_model(proto.SerializeToString())
    assert codec.wordwise and not any(
        piece_codec.wordwise for piece_codec in (multiword_codec, *unigram_codecs)
    )
    assert encode_texts(
        documents(spark, ["of the"]), multiword_codec, strict=True
    ).first().token_ids == [len(proto.pieces) - 1]


def test_wordwise_encoding_checks_parity(codec, unigram_codecs):
    mismatched_codec = replace(codec, original=unigram_codecs[0].original)
    with pytest.raises(ParityError, match="encodes 'abc' differently"):
        piece_encoding._encode(
            pa.array(["abc"]),
            mismatched_codec,
            True,
            1,
            WordwiseEncoder(mismatched_codec),
        )


def test_missing_tokenizer_dir_raises_actionable_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        load_codec(spark)


def test_edge_case_texts_round_trip(spark, codec):
    texts = [
        *make_edge_case_texts(random.Random(1)),
        "one",
        " <s>  two ",
        f"a{SPACE_MARKER}b",
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, texts), "token_ids"), codec
    )
    rows = rows_of(decode_ids(encoded_df, codec).orderBy("doc_id"))
    assert [row["token_ids"] for row in rows] == [
        None,
        *codec.original.encode(texts[1:]),
    ]
    assert [row["decoded_text"] for row in rows] == [*texts[:-1], "a b"]
    assert [row["round_trip"] for row in rows] == [True] * (len(texts) - 1) + [False]
    assert all(
        row["parity"] and row["n_tokens"] == len(row["token_ids"] or []) for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert encode_texts(documents(spark, []), codec).collect() == []


def test_decode_handles_control_pieces_invalid_ids_and_malformed_utf8(spark, codec):
    (word_id,), lead_byte_id = codec.original.encode(
        "word"
    ), codec.original.piece_to_id("<0xC3>")
    sequences = [
        [1, word_id, 2],
        [word_id, None, 10**6],
        [word_id, lead_byte_id],
        [],
        None,
    ]
    decoded_df = decode_ids(
        create_small_df(
            spark, enumerate(sequences), "n int, token_ids array<int>"
        ).coalesce(1),
        codec,
    )
    assert [row.decoded_text for row in decoded_df.orderBy("n").collect()] == [
        "word",
        "word ⁇  ⁇ ",
        "word�",
        "",
        None,
    ]
