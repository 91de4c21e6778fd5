"""One shard of an n-gram model: an Elias-Fano trie in a memory-mapped file (Pibiri and Venturini, 2017).

An n-gram is an array column of word ids: the context, nearest word first, followed by the predicted word. The trie has
one level per word. A level's ``pointers`` hold the start offset of each parent's children. Its ``words`` hold each
child's id plus a base that follows the previous parent's last value, so the whole level is increasing and finding a
child takes one successor search relative to that base.

Probabilities and back-off weights are quantized to one byte each. Code ``c`` represents ``10 ** -(c * c / COST_SCALE)``,
which gives likely words the highest resolution and lets scores be summed exactly as integer *costs*.
"""

from __future__ import annotations

import numpy as np

from fareguard.llm import elias_fano
from fareguard.llm.arrays import sizes_to_offsets, find_run_starts
from fareguard.llm.elias_fano import EliasFano
from fareguard.llm.storage import mmap_arrays, save_arrays

COST_SCALE = 4096


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize each probability to the nearest one-byte code."""
    return np.minimum(
        np.rint(np.sqrt(np.abs(np.log10(probabilities)) * COST_SCALE)), 255
    ).astype(np.uint8)


def codes_to_costs(codes: np.ndarray) -> np.ndarray:
    """Convert quantized codes to integer costs, defined as ``-COST_SCALE * log10(value)``."""
    return np.square(codes, dtype=np.int64)


def write_trie(
    path: str, ngrams: np.ndarray, probabilities: np.ndarray, backoffs: np.ndarray
) -> None:
    """Write sorted, distinct ``ngrams`` with one probability code per n-gram and one back-off code per context."""
    arrays = {"probabilities": probabilities, "backoffs": backoffs}
    parents = np.zeros(1, np.int64)
    for depth in range(len(ngrams)):
        nodes = find_run_starts(*ngrams[: depth + 1])
        pointers = np.append(nodes.searchsorted(parents), len(nodes))
        words = ngrams[depth, nodes].astype(np.int64)
        words += np.repeat(
            sizes_to_offsets(words[pointers[1:-1] - 1] + 1), np.diff(pointers)
        )
        for name, values in (("pointers", pointers), ("words", words)):
            arrays |= {
                f"{depth}.{name}.{part}": array
                for part, array in elias_fano.encode(values).items()
            }
        parents = nodes
    save_arrays(path, arrays)


class NgramTrie:
    """A memory-mapped trie of n-grams of a single order. Opening it reads only the file's array metadata."""

    def __init__(self, path: str, order: int) -> None:
        arrays = mmap_arrays(path)
        self.probabilities = arrays["probabilities"]
        self.backoffs = arrays["backoffs"]
        self.pointers = [
            EliasFano(arrays, f"{depth}.pointers.") for depth in range(order)
        ]
        self.words = [EliasFano(arrays, f"{depth}.words.") for depth in range(order)]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the n-grams found and their costs, using the context's back-off cost for missing n-grams.

        Adjacent n-grams with a common prefix share one search for it, so lookups are fastest on sorted input.
        """
        context_starts = find_run_starts(*ngrams[:-1])
        context_found = np.ones(len(context_starts), bool)
        nodes = np.zeros(len(context_starts), np.int64)
        for depth, words in enumerate(ngrams[:-1]):
            run_starts = find_run_starts(nodes)
            nodes, found = self._children(
                depth,
                nodes[run_starts],
                np.diff(run_starts, append=len(nodes)),
                words[context_starts],
            )
            context_found &= found
        counts = np.diff(context_starts, append=ngrams.shape[1])
        leaves, ngram_found = self._children(len(ngrams) - 1, nodes, counts, ngrams[-1])
        ngram_found &= context_found.repeat(counts)
        backoffs = (self.backoffs[nodes] * context_found).repeat(counts)
        return ngram_found, codes_to_costs(
            np.where(ngram_found, self.probabilities[leaves], backoffs)
        )

    def _children(
        self, depth: int, parents: np.ndarray, counts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's child node (0 if missing) and a found mask, given ``counts`` consecutive words per parent."""
        level, (starts, ends) = (
            self.words[depth],
            self.pointers[depth][np.stack([parents, parents + 1])],
        )
        bases = (level[np.maximum(starts - 1, 0)] + 1) * (starts > 0)
        children, found = level.successor(bases.repeat(counts) + words.astype(np.int64))
        found &= children < ends.repeat(counts)
        return children * found, found
