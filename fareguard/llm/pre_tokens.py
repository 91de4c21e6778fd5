"""Pre-tokenization for byte-level BPE. Tokens never cross pre-token boundaries.

The boundaries are those between matches of ``SPLIT_PATTERN``. Each depends only on a few neighbouring characters, so
they are computed for a whole batch with vectorized operations, without allocating a string per match.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareguard.llm.arrays import to_binary_array, get_bytes_and_offsets, to_code_points

# The split regex used with the BPE rank files, the contractions it matches, and the Unicode whitespace characters.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as one binary array, along with each text's offsets into that array."""
    utf8_bytes, text_offsets = get_bytes_and_offsets(texts)
    char_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    chars = np.append(to_code_points(utf8_bytes.tobytes().decode()), np.uint32(0))
    char_classes = _build_char_class_table()[chars]
    is_text_start = np.zeros(len(chars), bool)
    is_text_start[char_offsets.searchsorted(text_offsets)] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_leading_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_boundary[:-1] |= is_leading_space
    is_boundary[1:] &= ~(is_leading_space & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary & (chars == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (chars[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    boundaries = char_offsets[is_boundary]
    return to_binary_array(utf8_bytes, boundaries), boundaries.searchsorted(
        text_offsets
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    utf8_bytes = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    chars = to_binary_array(utf8_bytes, offsets).cast(pa.large_string())
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = _LETTER
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = _NUMBER
    char_classes[to_code_points(WHITESPACE)] = _SPACE
    return char_classes
