"""Patience diff: align two sequences on the items that are unique in both, then align the gaps between them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterable, Sequence

# A run of matching items: (start in left, start in right, length).
Block = tuple[int, int, int]


def align(
    left: Sequence[Hashable], right: Sequence[Hashable], anchors: Iterable[Block] = ()
) -> list[Block]:
    """Return the blocks from :func:`find_blocks_with_moves`, plus one for each anchor that no block fully covers.

    Patience diff cannot align regions that have no unique items. ``anchors`` are runs already known to match. Like a
    match on a unique item, each is extended in both directions for as long as the items are equal.
    """
    blocks = find_blocks_with_moves(left, right)
    covered_until = [0] * len(left)
    for i, _, length in blocks:
        covered_until[i : i + length] = [i + length] * length
    for i, j, length in anchors:
        if covered_until[i] < i + length:
            start, end, shift = i, i, j - i
            while (
                min(start, start + shift) > 0
                and left[start - 1] == right[start - 1 + shift]
            ):
                start -= 1
            while (
                end < min(len(left), len(right) - shift)
                and left[end] == right[end + shift]
            ):
                end += 1
            blocks.append((start, start + shift, end - start))
            covered_until[start:end] = [
                max(end, previous_end) for previous_end in covered_until[start:end]
            ]
    return blocks


def find_blocks_with_moves(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Return the blocks from :func:`find_aligned_blocks`, interleaved with blocks moved or duplicated in ``left``.

    An alignment preserves order and uses each item once, so it cannot represent moves or duplicates. Each such block
    starts at the first occurrence of its first item in ``right``, which keeps the search linear.
    """
    first_positions = dict(zip(reversed(right), reversed(range(len(right)))))
    blocks, i = [], 0
    for gap_end, aligned_j, aligned_length in [
        *find_aligned_blocks(left, right),
        (len(left), 0, 0),
    ]:
        while i < gap_end:
            j = first_positions.get(left[i], len(right))
            length = 0
            while (
                j + length < len(right)
                and i + length < gap_end
                and left[i + length] == right[j + length]
            ):
                length += 1
            if length:
                blocks.append((i, j, length))
            i += length or 1
        if aligned_length:
            blocks.append((i, aligned_j, aligned_length))
        i += aligned_length
    return blocks


def find_aligned_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Block]:
    """Return the aligned blocks in order, each as (start in ``left``, start in ``right``, length)."""
    matches = []
    stack = [(0, len(left), 0, len(right))]
    while stack:
        i, left_end, j, right_end = stack.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        left_unique, right_unique = _find_unique_positions(
            left, i, left_end
        ), _find_unique_positions(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        )
        matches += anchors
        for anchor_i, anchor_j in [*anchors, (left_end, right_end)] if anchors else []:
            stack.append((i, anchor_i, j, anchor_j))
            i, j = anchor_i + 1, anchor_j + 1

    blocks = []
    for i, j in sorted(matches):
        length = blocks[-1][2] if blocks else 0
        if blocks and blocks[-1][:2] == (i - length, j - length):
            blocks[-1] = (i - length, j - length, length + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _find_unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], piles[pile : pile + 1] = [pair[1]], [
            (pair, piles[pile - 1] if pile else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
