"""Vectorised NumPy helpers for batches of texts: byte access, word splitting and word hashing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillguard.llm.arrays import (
    splitmix64,
    lengths_to_row_indices,
    split_by_weight,
    concat_ranges,
)

TEXT_CHUNK_BYTES = 1 << 20

_LOAD_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_LOAD_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 64
# Fixed per-row overhead, which limits the number of rows in a chunk of very short texts.
_ROW_BYTES = 128


def to_valid_utf8(column: str | Column) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each to limit a task's memory usage."""
    return split_by_weight(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    column: str | Column,
    return_type: str,
    chunk_bytes: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, chunk_bytes)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return apply_in_chunks.asNondeterministic()(to_valid_utf8(column))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, padded with eight line feeds, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        np.concatenate([data, np.full(_LOAD_BYTES, ord("\n"), np.uint8)]),
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the UTF-8 bytes between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def load_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each offset in ``starts`` as a little-endian uint64."""
    unaligned_view = np.ndarray(len(data) - _LOAD_BYTES + 1, "<u8", data, strides=(1,))
    return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LOAD_BYTES)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    lengths = ends - starts
    hashes = splitmix64(
        load_bytes(data, starts, lengths) ^ lengths.view(np.uint64) * 0x9E3779B97F4A7C15
    )
    pending = np.flatnonzero(lengths > _LOAD_BYTES)
    for offset in range(_LOAD_BYTES, _LONG_WORD_BYTES, _LOAD_BYTES):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending] ^ load_bytes(data, starts[pending] + offset, remaining)
        )
        pending = pending[remaining > _LOAD_BYTES]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of all bytes except ASCII whitespace (space, and tab to carriage return)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to Unicode letters or combining marks."""
    mask = is_ascii_letter(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_indices))
    characters = pc.dictionary_encode(strings_from_offsets(non_ascii_bytes, offsets))
    is_match = np.asarray(pc.match_substring_regex(characters.dictionary, r"[\pL\pM]"))
    mask[non_ascii_indices] = np.repeat(
        is_match[characters.indices.to_numpy()], np.diff(offsets)
    )
    return mask


def is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return is_letter(data) | is_digit(data)


class Words:
    """A batch of texts split into words, the maximal runs of bytes that satisfy ``is_word_byte``.

    Text ``i`` has ``counts[i]`` words, at indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self._data, self._text_starts = utf8_bytes(terminated_texts)
        self._edges = np.flatnonzero(np.diff(is_word_byte(self._data), prepend=False))
        self._starts, self._ends = self._edges.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self._data, self._starts, self._ends)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return the vocabulary and each word's index into it."""
        words_and_separators = strings_from_offsets(
            self._data, np.append(self._edges, len(self._data))
        )
        encoded = pc.dictionary_encode(
            words_and_separators.take(np.arange(0, len(self._edges), 2))
        )
        return encoded.dictionary, encoded.indices.to_numpy()

    def positions(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_byte_starts = self._text_starts[
            np.searchsorted(self.bounds, word_indices, side="right") - 1
        ]
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                text_byte_starts,
                self._starts[word_indices],
                self._ends[word_indices],
            )
        )
        return starts - text_starts, ends - text_starts

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    def spread(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scatter per-word ``values`` into a zero-padded array, with text ``i`` at ``offsets[i]``."""
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], self.counts)] = values
        return padded
