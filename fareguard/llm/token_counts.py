"""Count the tokens that greedy longest-match WordPiece tokenization would produce, without materializing them.

The vocabulary is stored as a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021). When a
character cannot extend the current match, the failure link points to the node for the remaining suffix, and each node
stores the number of pieces completed by following its link. There is no backtracking, so time is linear in word length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fareguard.llm import documents as docs
from fareguard.llm.arrays import sizes_to_offsets, split_words
from fareguard.llm.tasks import Batches, map_batches, split_batches

_START, _CONTINUE, _DEAD_END = 0, 1, -1
_WORD_START_MARKER = "▁"


@dataclass(frozen=True)
class WordPieces:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_list(cls, pieces: Iterable[str], prefix: str = "##") -> WordPieces:
        """Build a vocabulary from a list in which continuation pieces start with ``prefix``."""
        pieces = set(pieces)
        continuing = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - continuing),
            frozenset(piece.removeprefix(prefix) for piece in continuing),
        )

    @classmethod
    def from_file(cls, path: str) -> WordPieces:
        """Load a SentencePiece ``.model``, skipping control, byte and unknown pieces, or a file with one piece per line."""
        if not path.endswith(".model"):
            with open(path, encoding="utf-8") as vocab_file:
                return cls.from_list(line.rstrip("\n") for line in vocab_file)
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_byte, model.is_unknown)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        continuing = {
            piece for piece in pieces if not piece.startswith(_WORD_START_MARKER)
        }
        # SentencePiece falls back to a standalone word-start marker; here any known character may start a word instead.
        starting = {piece[1:] for piece in pieces - continuing} | {
            piece for piece in continuing if len(piece) == 1
        }
        return cls(frozenset(starting), frozenset(continuing))


class PieceCounter:
    """Longest-match automaton for a vocabulary. Stores each node's ``edges``, ``failure`` link and ``popped`` count."""

    def __init__(self, vocabulary: WordPieces) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_START, piece) for piece in vocabulary.starting}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in vocabulary.continuing
        }
        self.failure, self.popped = [_DEAD_END] * len(self.edges), [0] * len(self.edges)
        queue = deque([_START, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUE, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _DEAD_END and character not in self.edges[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _DEAD_END:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][character],
                        popped,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it cannot be tokenized with this vocabulary."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, n_pieces = _START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces = n_pieces + popped[node]
                node = failure[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][character]
        while node != _CONTINUE:
            n_pieces = n_pieces + popped[node]
            node = failure[node]
            if node == _DEAD_END:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node


def count_tokens(documents_df: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are delimited by ASCII whitespace and have no length limit. A word that cannot be tokenized counts as a
    single unknown token. Null and empty texts have no tokens, null and duplicate ids pass through unchanged, other
    columns are ignored, and empty input returns no rows.
    """

    def count_batch_tokens(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            piece_counts = np.fromiter(
                map(_get_piece_counter(vocabulary).count, words.distinct.to_pylist()),
                np.int32,
            )[words.codes]
            n_tokens, n_unknown = (
                np.diff(sizes_to_offsets(counts)[words.bounds])
                for counts in (np.maximum(piece_counts, 1), piece_counts == 0)
            )
            yield [batch["doc_id"], np.diff(words.bounds), n_tokens, n_unknown]

    texts_df = documents_df.select(docs.doc_id(), docs.text())
    return map_batches(
        texts_df,
        count_batch_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


@lru_cache(maxsize=1)
def _get_piece_counter(vocabulary: WordPieces) -> PieceCounter:
    """Return the cached automaton. Python workers are reused across tasks, so each worker builds it once."""
    return PieceCounter(vocabulary)
