"""Vectorized word tokenization and hashing that operate directly on Arrow buffers.

The operators compare words and n-grams by their 64-bit hashes. The collision probability for any
two distinct values is about 5e-20.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesync.llm.arrays import lengths_to_offsets, expand_segments, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 byte prefixes of Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as byte ranges of ``data``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, using only its first ``max_bytes`` bytes if specified."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = self._eight_bytes(self.starts, lengths) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices, chunk_indices = expand_segments(extra_chunk_counts)
        word_indices = long_word_indices[word_indices]
        byte_offsets = (chunk_indices + 1) * 8
        chunk_hashes = self._eight_bytes(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        chunk_hashes = mix64(chunk_hashes + byte_offsets.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def passage(self, text_index: int, start: int, end: int) -> str:
        """Return a text's words in the range ``[start, end)``, preserving their spacing."""
        first_word = self.bounds[text_index] + start
        last_word = min(self.bounds[text_index] + end, self.bounds[text_index + 1]) - 1
        if last_word < first_word:
            return ""
        end_byte = self.starts[last_word] + self.lengths[last_word]
        return (
            self.data[self.starts[first_word] : end_byte]
            .tobytes()
            .decode(errors="replace")
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = _to_padded_bytes(texts)
    return _words(data, offsets, (data != 0x20) & ~_in_char_range(data, "\t", "\r"))


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then split with ``tokenize_whitespace``."""
    return tokenize_whitespace(pc.ascii_lower(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, ignoring punctuation and whitespace."""
    data, offsets = _to_padded_bytes(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    for prefix in _PUNCTUATION_PREFIXES:
        punctuation_starts = multibyte_starts
        for i, byte in enumerate(prefix):
            punctuation_starts = punctuation_starts[
                data[punctuation_starts + i] == byte
            ]
        word_mask[punctuation_starts[:, None] + np.arange(len(prefix) + 1)] = False
    return _words(data, offsets, word_mask)


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into a byte buffer and return it with the per-text offsets.

    The buffer is padded with one space before each text and eight spaces at the end.
    """
    padded_texts = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    offsets = lengths_to_offsets(pc.binary_length(padded_texts).to_numpy())
    data = np.full(offsets[-1] + 8, 0x20, np.uint8)
    data[:-8] = np.frombuffer(padded_texts.buffers()[2], np.uint8, offsets[-1])
    return data, offsets


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[::2] + 1
    return Words(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, offsets),
    )
