"""A common interface over tokenizer families, for encoding text to token ids and mapping ids back to bytes."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from rxlake.functions.text import WHITE_SPACE
from rxlake.llm.batches import slices
from rxlake.llm.words import lengths_to_offsets
from rxlake.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# The last two UTF-8 bytes of each whitespace character. U+180E was whitespace in older Unicode versions.
_WHITE_SPACE_ENDINGS = [
    int.from_bytes(space.encode()[-2:], "big") for space in f"{WHITE_SPACE}\u180e"
]
_WORDS_PER_LINE, _BYTES_PER_CALL = 32, 2**16
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

EncodeFn = Callable[[list[str]], list[list[int]]]


class Vocabulary(NamedTuple):
    """A tokenizer for space-prefixed texts. It adds no special tokens and treats any in the input as plain text.

    `token_bytes` maps each token id to its bytes. `start` builds the encode function and is called once per task.
    `wordwise` is true if the model guarantees that no token crosses a word boundary, so words can be encoded
    independently.
    """

    token_bytes: pa.BinaryArray
    start: Callable[[], EncodeFn]
    wordwise: bool


def read_model_file(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any Spark-readable path, defaulting to `default_name` in `$TOKENIZER_DIR`."""
    if path is not None:
        return filesystem.read_bytes(spark, path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds it"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name).read_bytes()


def load_byte_level_vocabulary(model_bytes: bytes) -> Vocabulary:
    """Load a byte-level BPE vocabulary from the JSON format of the `tokenizers` library."""
    config = json.loads(model_bytes)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (config.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level one")
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    def make_encode_fn() -> EncodeFn:
        # Disable parallelism, because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(model_bytes)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    splits_at_spaces = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    no_preprocessing = not config.get("normalizer") and all(
        token["special"] for token in config["added_tokens"]
    )
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    )
    return Vocabulary(
        token_bytes, make_encode_fn, splits_at_spaces and no_preprocessing
    )


def load_sentencepiece_vocabulary(model_bytes: bytes) -> Vocabulary:
    """Load a SentencePiece vocabulary. The input's leading space serves as the model's dummy prefix."""
    proto = ModelProto.FromString(model_bytes)
    normalizer_spec = proto.normalizer_spec
    wordwise = (
        proto.trainer_spec.model_type == TrainerSpec.BPE
        and not (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        and not any(
            SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in proto.pieces
        )
    )
    if wordwise:
        # The last word may be a single space, and SentencePiece adds no dummy prefix to an empty string.
        normalizer_spec.add_dummy_prefix = False
    model = proto.SerializeToString()
    prefix_length = int(normalizer_spec.add_dummy_prefix)

    def make_encode_fn() -> EncodeFn:
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: processor.encode(
            [text[prefix_length:] for text in texts], num_threads=1
        )

    def piece_to_bytes(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == ModelProto.SentencePiece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        return piece.piece.replace(SPACE_MARKER, " ").encode()

    return Vocabulary(
        pa.array(map(piece_to_bytes, proto.pieces)), make_encode_fn, wordwise
    )


class SpacePrefixedTexts:
    """Texts with a space prepended. A word starts at each ASCII space that does not follow other whitespace."""

    def __init__(self, texts: pa.StringArray):
        self.texts = pc.binary_join_element_wise(" ", texts, "")

    @cached_property
    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words as a dictionary-encoded array, and each text's offsets into that array."""
        data, text_offsets = _get_bytes_and_offsets(self.texts)
        is_word_start = np.append(data == 0x20, True)
        space_positions = np.flatnonzero(is_word_start)
        is_word_start[
            space_positions[_may_follow_white_space(data, space_positions)]
        ] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _get_bytes_and_offsets(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1]), offsets


def _may_follow_white_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last, second_last = (
        data.take(positions - offset, mode="clip").astype(np.uint16)
        for offset in (1, 2)
    )
    return (last <= 0x20) | np.isin(second_last << 8 | last, _WHITE_SPACE_ENDINGS)


class Encoder:
    """A per-task encoder for a vocabulary. `lengths` holds each token's byte length, indexed by id."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._encode = vocabulary.start()
        self.lengths = pc.binary_length(vocabulary.token_bytes).to_numpy()

    def encode(self, prefixed: SpacePrefixedTexts) -> pa.ListArray:
        """Return the token ids of each text. A `wordwise` vocabulary encodes each distinct word once per call."""
        if not self.vocabulary.wordwise:
            return self._encode_each(prefixed.texts)
        words, text_offsets = prefixed.words
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def restores(self, ids: pa.ListArray, texts: pa.StringArray) -> np.ndarray:
        """Return a mask of the texts whose token ids decode back to exactly the original bytes."""
        tokens = self.vocabulary.token_bytes.take(ids.flatten())
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(ids.value_lengths().to_numpy()), tokens
            ),
            b"",
        )
        return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def _encode_each(self, strings: pa.StringArray) -> pa.ListArray:
        batches = slices(pa.record_batch({"text": strings}), _BYTES_PER_CALL)
        encoded = (
            pa.array(self._encode(batch["text"].to_pylist()), _TOKEN_IDS_TYPE)
            for batch in batches
        )
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Join words into lines for faster tokenization, then split the token ids back into words by byte offset."""
        data, offsets = _get_bytes_and_offsets(words)
        is_line_start = _may_follow_white_space(data, offsets)
        is_line_start[::_WORDS_PER_LINE] = is_line_start[-1] = True
        line_offsets = np.flatnonzero(is_line_start)
        lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, words), "")
        encoded = self._encode_each(lines)
        is_lossless = self.restores(encoded, lines)

        # If a line does not round-trip, byte offsets cannot align tokens to words, so encode its words individually.
        ids = encoded.filter(is_lossless).flatten()
        aligned = np.repeat(is_lossless, np.diff(line_offsets))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[ids]),
            lengths_to_offsets(np.diff(offsets)[aligned]),
        )
        combined = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(id_offsets, ids),
                self._encode_each(words.filter(~aligned)),
            ]
        )
        return combined.take(
            np.argsort(np.argsort(~aligned, kind="stable"), kind="stable")
        )


class CachingEncoder(Encoder):
    """An `Encoder` that caches each word's token ids across calls.

    When the cache exceeds `memory_bytes`, all words except those from the latest call are evicted.
    """

    def __init__(self, vocabulary: Vocabulary, memory_bytes: int):
        super().__init__(vocabulary)
        self.memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        if (is_new := indices < 0).any():
            indices = np.where(
                is_new, len(self._words) + np.cumsum(is_new) - 1, indices
            )
            misses = words.filter(is_new)
            self._ids = pa.concat_arrays([self._ids, super()._encode_words(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        ids = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > self.memory_bytes:
            self._words, self._ids = words, ids
        return ids
