"""Encode text as token ids using a ``tokenizers`` file, caching results so each distinct word is tokenized once."""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareguard.llm.arrays import to_binary_array, get_bytes_and_offsets
from fareguard.llm.tasks import slice_texts

MAX_CACHE_BYTES = 40 * 2**20
BYTES_PER_CALL = 2**16

# Used to check that word-by-word encoding produces the same ids as encoding the whole text.
_PROBE_TEXT = "It's one  of the\n\n\tlines, 12 34 . . . etc., \u00c9t\u00e9.\u00a0 \u0301x\nNew York.com, e.g. \n"

# Latin, Greek and Cyrillic letters that remain letters when lowercased. These are stable across Unicode versions.
_LETTERS = [
    character for character in map(chr, range(0x500)) if character.lower().isalpha()
]
_SPACES = [character for character in map(chr, range(0x3001)) if character.isspace()]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of token ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes documents as token ids without special tokens, appending ``end_id`` to each. Serialized with the tasks."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def from_file(cls, path: str, end_id: int = 0) -> DocumentTokenizer:
        """Load a tokenizer from a JSON file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def id_count(self) -> int:
        """The highest token id plus one."""
        return _get_encoder(self).id_count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, offsets = _get_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def get_id_dtype(id_count: int) -> np.dtype:
    """Return the dtype used to store token ids between tasks for a vocabulary of ``id_count`` ids."""
    return np.dtype("<u2" if id_count <= 2**16 else "<u4")


class _WordEncoder:
    """Splits texts into chunks at boundaries that no token crosses, and caches the token ids of each chunk."""

    def __init__(self, settings: DocumentTokenizer) -> None:
        self.tokenizer = Tokenizer.from_str(settings.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_count = max(settings.end_id, *self.tokenizer.get_vocab().values()) + 1
        self.kind = get_id_dtype(self.id_count)
        self.known_chunks = self.known_ids = pa.array([], pa.binary())

        # Fast path: a word of plain letters is a single pre-token, so it can go straight to the model once normalized.
        letters = "".join(
            letter for letter in _LETTERS if len(self._pieces(f"a{letter}a")) == 1
        )
        self.spelling = {
            ord(character): "".join(self._pieces(character))
            for character in f" {letters}"
        }
        self.is_plain = re.compile(f" ?[a{letters}]+").fullmatch
        self.by_words = True
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.by_words = self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._whole_text_ids(_PROBE_TEXT) and all(
            re.fullmatch(r"[<\[][^\s.,]*", token.content) and not token.rstrip
            for token in added_tokens
        )
        self.known_chunks = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_words:
            is_boundary[_find_word_boundaries(text_bytes)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(text_bytes, boundaries).dictionary_encode()
        id_bytes, chunk_offsets = get_bytes_and_offsets(
            self._recall(chunks.dictionary.cast(pa.binary())).take(chunks.indices)
        )
        return (
            id_bytes.view(self.kind),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.kind.itemsize,
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, tokenizing and caching any cache misses. Chunks must be distinct."""
        # Frequent words tend to be cached early, so evict the newer half.
        while self.known_chunks.nbytes + self.known_ids.nbytes > MAX_CACHE_BYTES:
            half = len(self.known_chunks) // 2
            self.known_chunks, self.known_ids = (
                self.known_chunks[:half],
                self.known_ids[:half],
            )
        chunk_indices = pc.index_in(self.known_chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        ).to_numpy()
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_chunks) + np.arange(
            len(new_chunks)
        )
        new_ids = [
            self._tokenize(new_chunks[row_slice])
            for row_slice in slice_texts(new_chunks, BYTES_PER_CALL)
        ]
        self.known_chunks = pa.concat_arrays([self.known_chunks, new_chunks])
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        return self.known_ids.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        ids = []
        offsets = [0]
        model_tokenize = self.tokenizer.model.tokenize
        for chunk in chunks.cast(pa.string()).to_pylist():
            if self.by_words and self.is_plain(chunk):
                ids += [
                    token.id for token in model_tokenize(chunk.translate(self.spelling))
                ]
            else:
                ids += self._whole_text_ids(chunk)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self.kind), np.array(offsets)).cast(
            pa.binary()
        )

    def _whole_text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, returning the pieces that the tokenizer would pass to its model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


@lru_cache(maxsize=1)
def _get_encoder(settings: DocumentTokenizer) -> _WordEncoder:
    """Return the cached encoder. Python workers are reused, so its chunk cache persists across tasks."""
    return _WordEncoder(settings)


def _build_suffix_mask(characters: list[str]) -> np.ndarray:
    """Build a lookup table of whether UTF-8 text ending in a given byte pair may end in one of ``characters``."""
    mask = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        mask[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return mask


_ENDS_IN_LETTER = _build_suffix_mask(_LETTERS)
_ENDS_IN_SPACE = _build_suffix_mask(_SPACES)


def _find_word_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace starts, a comma or period follows a letter, or a word starts a line."""
    tail = text_bytes[2:]
    space_offsets = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n")))
    space_offsets = (
        space_offsets[
            ~_ENDS_IN_SPACE[text_bytes[space_offsets], text_bytes[1:][space_offsets]]
        ]
        + 2
    )
    punct_offsets = np.flatnonzero((tail == ord(",")) | (tail == ord(".")))
    punct_offsets = (
        punct_offsets[
            _ENDS_IN_LETTER[text_bytes[punct_offsets], text_bytes[1:][punct_offsets]]
        ]
        + 2
    )
    line_starts = (
        space_offsets[
            (text_bytes[space_offsets] == ord("\n"))
            & (space_offsets + 1 < len(text_bytes))
        ]
        + 1
    )
    return np.concatenate(
        [
            space_offsets,
            punct_offsets,
            line_starts[_ENDS_IN_LETTER[0, text_bytes[line_starts]]],
        ]
    )
