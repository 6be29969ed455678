"""Encode and decode SentencePiece token ids, using a model converted to the `tokenizers` library."""

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from rxlake.llm.batches import SLICE_BYTES, Arrays, with_computed
from rxlake.llm.encoders import (
    EncodeFn,
    CachingEncoder,
    SpacePrefixedTexts,
    Vocabulary,
    read_model_file,
)
from rxlake.llm.words import lengths_to_offsets

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece

# Edge cases most likely to expose conversion errors: whitespace, special token literals and rare characters.
_PARITY_CHECK_TEXTS = (
    "",
    " ",
    " leading,  doubled and trailing ",
    "x" + " " * 41 + "y",
    "tab\tand\r\nline ends\n\n",
    f"<s> </s> <unk> <0x41> {SPACE_MARKER}",
    "naïve ﬁancé 1,234.50 Ⅻ 東京 🧪\x00",
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
ENCODED_SCHEMA = (
    "token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
)
# Encodings are much larger than the input text, and a reused worker retains the memory of its largest batch.
_WHOLE_TEXT_SLICE_BYTES = 2**16
_WORD_CACHE_BYTES = 2**22
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ParityError(ValueError):
    """Raised when the converted model and the SentencePiece library produce different token ids."""


@dataclass(frozen=True)
class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model.

    `surfaces` holds the decoded bytes of every piece, followed by the variants used at the start of a text.
    `wordwise` is true if a word always encodes to the same pieces, regardless of context.
    """

    tokenizer: Tokenizer
    original: SentencePieceProcessor
    surfaces: pa.BinaryArray
    is_visible: np.ndarray
    wordwise: bool

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return each text's token ids, without control tokens. `tokenizers` encodes the batch in parallel."""
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def agrees(self, texts: list[str], token_ids: Iterable[list[int]]) -> list[bool]:
        """Return whether each text's token ids match those from the SentencePiece library."""
        return [
            self.original.encode(text) == ids for text, ids in zip(texts, token_ids)
        ]

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Out-of-vocabulary ids map to the unknown token; invalid UTF-8 is replaced."""
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.is_visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.original.unk_id())
        visible_indices = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.surfaces.take(ids), mask=token_ids.is_null()
            ),
            b"",
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text and text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


def parse_model(model_bytes: bytes) -> PieceCodec:
    """Build a codec from a serialised unigram or BPE model.

    The conversion is validated by encoding every vocabulary piece and a set of edge cases with both libraries.
    Models that use an unsupported feature, such as whitespace as a suffix, fail this check with `ParityError`.
    """
    proto = ModelProto.FromString(model_bytes)
    tokenizer = Tokenizer(_build_tokenizer_model(proto))
    tokenizer.normalizer = _build_normaliser(proto.normalizer_spec)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    codec = PieceCodec(
        tokenizer,
        SentencePieceProcessor(model_proto=model_bytes),
        pa.array(
            [
                _decode_piece(piece, proto, at_start)
                for at_start in (False, True)
                for piece in proto.pieces
            ]
        ),
        np.array([piece.type != _Piece.CONTROL for piece in proto.pieces]),
        _is_wordwise(proto),
    )
    check_texts = [
        *_PARITY_CHECK_TEXTS,
        *(piece.piece.replace(SPACE_MARKER, " ") for piece in proto.pieces),
    ]
    if not all(matches := codec.agrees(check_texts, codec.encode(check_texts))):
        raise ParityError(
            f"the rebuilt model encodes {check_texts[matches.index(False)]!r} differently"
        )
    return codec


def _is_wordwise(proto: ModelProto) -> bool:
    """Check for a BPE model whose normaliser only prepends a space marker and whose pieces never span words."""
    spec = proto.normalizer_spec
    pieces = [piece.piece for piece in proto.pieces]
    return (
        proto.trainer_spec.model_type == TrainerSpec.BPE
        and spec.add_dummy_prefix
        and not (spec.precompiled_charsmap or spec.remove_extra_whitespaces)
        and SPACE_MARKER in pieces
        and not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
    )


def _build_normaliser(spec: NormalizerSpec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence(steps)


def _build_tokenizer_model(proto: ModelProto) -> models.Model:
    """Build a unigram model from the piece scores, or a BPE model with merges ranked by those scores."""
    # Input spaces are all replaced by the marker, so a leading space stops reserved pieces from matching input text.
    reserved_types = (_Piece.UNKNOWN, _Piece.CONTROL, _Piece.UNUSED)
    tokens = [
        f" {piece.piece}" if piece.type in reserved_types else piece.piece
        for piece in proto.pieces
    ]
    unk_id = [piece.type for piece in proto.pieces].index(_Piece.UNKNOWN)
    model_type = proto.trainer_spec.model_type
    byte_fallback = proto.trainer_spec.byte_fallback
    if model_type == TrainerSpec.UNIGRAM:
        # Byte pieces like <0x41> can't be renamed, so score them below any other segmentation of those six characters.
        byte_score = 7 * min(-1.0, *(piece.score for piece in proto.pieces))
        scores = [
            byte_score if piece.type == _Piece.BYTE else piece.score
            for piece in proto.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, byte_fallback)
    if model_type != TrainerSpec.BPE:
        raise ValueError("only unigram and BPE models can be rebuilt")
    scores = {
        piece.piece: piece.score
        for piece in proto.pieces
        if piece.type == _Piece.NORMAL
    }
    merges = [
        (piece[:split], piece[split:])
        for piece in scores
        for split in range(1, len(piece))
    ]
    merges = [
        (left, right) for left, right in merges if left in scores and right in scores
    ]
    # SentencePiece breaks score ties by merging leftmost first, which favours the longer left piece.
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    return models.BPE(
        vocabulary,
        merges,
        unk_token=tokens[unk_id],
        fuse_unk=True,
        byte_fallback=byte_fallback,
    )


def _decode_piece(piece: _Piece, proto: ModelProto, at_start: bool) -> bytes:
    """Decode a piece to bytes. At the start of a text, strip the dummy prefix added during encoding."""
    if piece.type == _Piece.CONTROL:
        return b""
    if piece.type == _Piece.UNKNOWN:
        return proto.trainer_spec.unk_surface.encode()
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    token = (
        piece.piece.removeprefix(SPACE_MARKER)
        if at_start and proto.normalizer_spec.add_dummy_prefix
        else piece.piece
    )
    return token.replace(SPACE_MARKER, " ").encode()


def load_codec(spark: SparkSession, model_path: str | None = None) -> PieceCodec:
    """Load a model from any path Spark can read. Defaults to `DEFAULT_MODEL_FILE` in `$TOKENIZER_DIR`."""
    return parse_model(read_model_file(spark, model_path, DEFAULT_MODEL_FILE))


class WordwiseEncoder:
    """Per-task wrapper for a wordwise codec that caches token ids and only encodes a word on a cache miss."""

    def __init__(self, codec: PieceCodec, memory_bytes: int = _WORD_CACHE_BYTES):
        self.codec = codec
        self.memory_bytes = memory_bytes

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the same token ids as `PieceCodec.encode`, or null for a null text."""
        is_non_empty = pc.not_equal(texts, "")
        # The model treats a literal marker as a space, so it must also act as a word separator.
        prefixed_texts = SpacePrefixedTexts(
            pc.replace_substring(texts.filter(is_non_empty), SPACE_MARKER, " ")
        )
        encoded = (
            [self._encoder.encode(prefixed_texts)] if is_non_empty.true_count else []
        )
        indices = pc.if_else(
            is_non_empty,
            pc.cumulative_sum(is_non_empty.cast(pa.int32()), skip_nulls=True),
            0,
        )
        return pa.concat_arrays([pa.array([[]], _TOKEN_IDS_TYPE), *encoded]).take(
            indices
        )

    @cached_property
    def _encoder(self) -> CachingEncoder:
        token_bytes = self.codec.surfaces[: len(self.codec.is_visible)]
        return CachingEncoder(
            Vocabulary(token_bytes, self._start, wordwise=True), self.memory_bytes
        )

    def _start(self) -> EncodeFn:
        # Skip the normaliser: words already have a leading space, and it would add another.
        tokenizer = Tokenizer(self.codec.tokenizer.model)
        tokenizer.pre_tokenizer = self.codec.tokenizer.pre_tokenizer
        return replace(self.codec, tokenizer=tokenizer).encode


def encode_texts(
    docs: DataFrame,
    codec: PieceCodec,
    *,
    strict: bool = False,
    threads: int = 2,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `round_trip` and `parity` for each full text, using `threads` threads per task.

    `round_trip` is true if decoding reproduces the text; normalisation or a literal space marker can prevent this.
    `parity` is true if the SentencePiece library produces the same ids. Both are checked for every text, and a parity
    mismatch fails the job when `strict` is set. Wordwise models use a per-task word cache, but parity is still
    checked on the full text.

    A null text has null ids, 0 tokens and a true `round_trip`; an empty text has an empty id list. Control token
    literals such as `<s>` are encoded as plain text. Duplicate rows get identical results, and duplicates within a
    slice, such as a document sampled repeatedly in a data mix, are encoded once. Empty input gives empty output.
    """
    by_words, max_bytes = (
        (WordwiseEncoder(codec), SLICE_BYTES)
        if codec.wordwise
        else (None, _WHOLE_TEXT_SLICE_BYTES)
    )
    encode = partial(
        _encode, codec=codec, strict=strict, threads=threads, by_words=by_words
    )
    return with_computed(
        docs, encode, ENCODED_SCHEMA, col(text_column), max_bytes=max_bytes
    )


def decode_ids(
    df: DataFrame, codec: PieceCodec, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text` (null for null ids). Control tokens are dropped, and invalid ids decode as unknown."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded_text", arrow_udf(decode, "string")(ids_column))


def _encode(
    texts: pa.Array,
    codec: PieceCodec,
    strict: bool,
    threads: int,
    by_words: WordwiseEncoder | None = None,
) -> Arrays:
    # `tokenizers` sizes its thread pool from the environment on a worker's first encode call.
    os.environ.update(
        RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM=str(threads > 1)
    )
    texts = texts.dictionary_encode(null_encoding="encode")
    distinct_texts = texts.dictionary
    strings = distinct_texts.fill_null("").to_pylist()
    if by_words:
        ids = by_words.encode(distinct_texts.cast(pa.string()))
    else:
        ids = pa.array(
            codec.encode(strings),
            _TOKEN_IDS_TYPE,
            mask=distinct_texts.is_null().to_numpy(zero_copy_only=False),
        )
    matches = codec.agrees(
        strings,
        (row.tolist() for row in ids.fill_null([]).to_numpy(zero_copy_only=False)),
    )
    if strict and not all(matches):
        raise ParityError(
            f"the rebuilt model encodes {strings[matches.index(False)]!r:.200} differently"
        )
    results = {
        "token_ids": ids,
        "n_tokens": ids.value_lengths().fill_null(0),
        "round_trip": pc.equal(codec.decode(ids), distinct_texts).fill_null(True),
        "parity": pa.array(matches, pa.bool_()),
    }
    return {name: values.take(texts.indices) for name, values in results.items()}


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and token count, with round-trip and parity flags."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded_df = encode_texts(docs, load_codec(spark, model_path))
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip", "parity")
