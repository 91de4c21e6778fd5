"""Small NumPy and Arrow routines that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the usual multiplier for scattering bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The words of some texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class HashedWords(NamedTuple):
    """A hash of each word of some texts, and its bytes among theirs. Text ``i`` starts at word ``bounds[i]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts at ASCII white space, and hash all words together, eight bytes at a time."""
    content, text_bounds = get_bytes_and_offsets(texts)
    padded = np.pad(content, (1, 8), constant_values=ord(" "))
    is_letter = (padded != 32) & ((padded < 9) | (padded > 13))
    is_edge = np.zeros(len(padded) - 1, bool)
    is_edge[text_bounds] = True
    is_edge |= is_letter[1:] != is_letter[:-1]
    starts = (is_edge & is_letter[1:]).nonzero()[0]
    ends = (is_edge & is_letter[:-1]).nonzero()[0]

    def hash_parts(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Hash the next eight bytes of a word, or the fewer that are left, with how many are left."""
        parts = np.ndarray(len(content), "<u8", padded, offset=1, strides=1)[places]
        parts <<= (64 - 8 * np.minimum(left, 8)).view(np.uint64)
        return combine_hashes(
            combine_hashes(parts.byteswap(), left.view(np.uint64)), GOLDEN_RATIO_64
        )

    hashes = hash_parts(starts, ends - starts)
    long = (ends - starts > 8).nonzero()[0]
    counts = (ends[long] - starts[long] - 1) // 8
    places = starts[long].repeat(counts) + 8 * concat_ranges(
        np.ones_like(counts), counts
    )
    hashes[long] += np.add.reduceat(
        hash_parts(places, ends[long].repeat(counts) - places),
        sizes_to_offsets(counts)[:-1],
    )
    return HashedWords(hashes, starts, ends, starts.searchsorted(text_bounds))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    coded = parts.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        coded.dictionary,
        coded.indices.to_numpy(),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them, the first included."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every start and size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive items into runs that exceed ``budget`` by less than their last item."""
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array, end to end, and the bounds of its values among them."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each run of ``content`` as one binary value, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned numbers."""
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= GOLDEN_RATIO_64
    return mixed


def compute_word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, built by doubling the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
