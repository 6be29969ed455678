"""Tokenize a batch of texts into flat NumPy arrays, so that tasks need no Python loop over words.

Words have three representations. A *hash* is fast and stable across tasks; collisions can be crafted, so hashes are
only used for candidate generation and features. An *ID* is exact, but valid only within its batch. A *digest* is
cryptographic, and confirms that words in different tasks are equal.
"""

import string
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7f\pL\pM]"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def combine(names: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Combine each hash in `names` with another hash or integer into an order-dependent 64-bit hash."""
    return mix64(names * _STEP + np.asarray(others).astype(np.uint64, copy=False))


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based IDs, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def number_pairs(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Encode each ordered pair of IDs as a single ID."""
    return factorize(pa.array(firsts.astype(np.int64) << 32 | seconds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def positions_in_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def span_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def reduce_windows(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by merging progressively longer sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values


def make_lowercase_table(allowed_chars: str) -> bytes:
    """Build a `Words` translation table that lowercases A-Z, then maps ASCII outside `allowed_chars` to spaces."""
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else ord(" ")
        for byte in ASCII_LOWER_CASE
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """A batch of texts tokenized on ASCII whitespace. A null text has no words.

    `data` holds the UTF-8 bytes of all texts, each followed by a line feed, after an optional byte translation.
    Text i starts at byte `byte_bounds[i]` and has `counts[i]` words, starting at word index `bounds[i]`. Word j spans
    the bytes from `starts[j]` to `ends[j]` (exclusive), and belongs to text `owners[j]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.byte_bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = self.byte_bounds[-1]
        padded = terminated.buffers()[2][:size].to_pybytes().translate(
            translation_table
        ) + bytes(8)
        self.data = np.frombuffer(padded, np.uint8, size)
        self._eight_bytes_from = np.ndarray(size, "<u8", padded, strides=1)
        self.starts, self.ends = true_spans(_is_word_byte(self.data))
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of letters in any script."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_NON_LETTER_PATTERN, " "
            ),
            _LETTERS_ONLY,
        )

    def spellings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = lengths_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = self.data[_is_word_byte(self.data)]
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def numbers(self) -> np.ndarray:
        """Return the batch-local ID of each word."""
        return factorize(self.spellings())

    def digests(self, firsts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the first 128 bits of the SHA-256 digest of each span of words, with whitespace normalized."""
        keep_mask = _is_word_byte(self.data)
        normalized = np.where(keep_mask, self.data, ord(" "))
        keep_mask[self.ends] = True
        joined = normalized[keep_mask].tobytes()
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        spans = zip(offsets[firsts].tolist(), offsets[ends].tolist())
        return pa.array(
            [sha256(joined[start:end]).digest()[:16] for start, end in spans],
            pa.binary(),
        )

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty span of `data`, read in eight-byte blocks."""
        lengths = ends - starts
        block_counts = (lengths + 7) // 8
        block_offsets = lengths_to_offsets(block_counts)
        byte_offsets = positions_in_groups(block_counts) * 8
        blocks = self._eight_bytes_from[np.repeat(starts, block_counts) + byte_offsets]
        blocks[block_offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
        block_hashes = mix64(blocks + (byte_offsets + 1).astype(np.uint64) * _STEP)
        return combine(np.add.reduceat(block_hashes, block_offsets[:-1]), lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.bounds[:-1], window_counts) + positions_in_groups(
            window_counts
        )

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `selection` is a boolean mask or an array of word indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))
