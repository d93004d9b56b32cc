"""Vectorized tokenization of text chunks, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables that flag word bytes. Both treat non-ASCII characters as word characters.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of several texts, flattened in text order.

    Word ``i`` is ``vocabulary[ids[i]]`` and starts at byte ``starts[i]`` of the concatenated texts.
    Text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across chunks."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(float)

    def spelled(self, start: int, stop: int) -> list[str]:
        """Return the words from ``start`` to ``stop`` (exclusive) as strings."""
        return self.vocabulary.take(self.ids[start:stop]).to_pylist()


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Tokenize each text into maximal runs of the bytes flagged in ``word_bytes``."""
    data, offsets = utf8_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    starts = np.flatnonzero(is_word_start)
    word_data = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(word_data)
    )
    encoded = words.dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, ids, starts, np.searchsorted(starts, offsets)
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-case the texts and replace non-ASCII whitespace and punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def plain_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-case runs of letters and digits, in any script."""
    return split_words(normalize_texts(texts), ALPHANUMERIC)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and the text start offsets plus the final end offset."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the concatenated texts and the length of each text."""
    utf32 = utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(sizes))[range_ids]


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return well-mixed hashes of ordered pairs of unsigned 64-bit integers."""
    # The multipliers come from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))
