"""Approximate search for windows of benchmark text, using a q-gram filter followed by banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a window of m characters that matches with k edits preserves at least
m + 1 - q(k + 1) of its q-grams, and these lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only the bands in which a window reaches that
threshold are aligned. The filter has no false negatives, and the alignment removes all false positives.

Most hits are random matches of frequent q-grams and are isolated in their band. A single-pass counting prefilter
discards these, so only the few remaining hits are sorted and counted per window.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np

from fareguard.llm.arrays import (
    sizes_to_offsets,
    to_code_points,
    concat_ranges,
    find_run_starts,
    slice_by_budget,
    compute_rolling_hashes,
)

_SPACE, _NOTHING = ord(" "), 0
_MIN_BUCKET_BITS = 21
_CHARS_PER_BATCH = 2**16
_HITS_PER_BATCH = 2**16
_ALIGNMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchSettings:
    """Window sizes and edit distance limits for approximate matching.

    Each item is split into windows of ``window_chars`` starting every ``stride_chars``, plus a final window aligned to
    its end. A shorter item is a single window. A match allows at most ``edit_rate`` edits per character, capped so that
    at least one q-gram is preserved. Windows under ``min_edited_chars`` must match exactly to avoid spurious matches.

    To detect excerpts and fragments, items are also split into windows of ``short_window_chars``. These are more prone
    to spurious matches, so they use the lower of ``short_edit_rate`` and ``edit_rate``.
    """

    window_chars: int = 80
    stride_chars: int = 10
    edit_rate: float = 0.1
    q: int = 8
    min_edited_chars: int = 24
    short_window_chars: int = 40
    short_stride_chars: int = 5
    short_edit_rate: float = 0.05

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed in a window of the given length."""
        max_by_rate = np.floor(length * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(max_by_rate, length // self.q - 1) * (
            length >= self.min_edited_chars
        )

    def for_short_windows(self) -> MatchSettings:
        """Return a copy that uses the short-window size, stride and edit rate."""
        return replace(
            self,
            window_chars=self.short_window_chars,
            stride_chars=self.short_stride_chars,
            edit_rate=min(self.short_edit_rate, self.edit_rate),
        )


def normalize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the text and collapse each run of non-alphanumeric characters into one space. Return the normalized
    code points and their offsets in the original text."""
    code_points = to_code_points(text)
    normalized = np.where(
        code_points < 2**16,
        _build_normalization_table().take(code_points, mode="clip"),
        code_points,
    )
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= normalized[:-1] != _SPACE
    offsets = keep_mask.nonzero()[0]
    if len(offsets) and normalized[offsets[-1]] == _SPACE:
        offsets = offsets[:-1]
    return normalized[offsets], offsets


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts, their offsets (``bounds``), and a 32-bit hash of the q-gram at each position."""

    chars: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[np.ndarray], q: int) -> NormalizedTexts:
        """Concatenate and hash the texts once, so they can be searched against multiple indexes."""
        chars = np.concatenate([*texts, np.zeros(0, np.uint32)])
        hashes = np.empty(max(len(chars) - q + 1, 0), np.uint32)
        for start in range(0, len(hashes), _CHARS_PER_BATCH):
            batch = chars[start : start + _CHARS_PER_BATCH + q - 1].astype(np.uint64)
            hashes[start : start + _CHARS_PER_BATCH] = compute_rolling_hashes(
                batch, q
            ) >> np.uint64(32)
        return cls(chars, sizes_to_offsets([len(text) for text in texts]), hashes)


class _Windows(NamedTuple):
    """An ordered set of long or short windows.

    ``needed`` is the minimum number of shared q-grams per window, and ``needed_at`` is that threshold per character.
    """

    items: np.ndarray
    starts: np.ndarray
    last_grams: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    needed_at: np.ndarray

    @classmethod
    def over(
        cls, sizes: np.ndarray, settings: MatchSettings, min_item_chars: int
    ) -> _Windows:
        """Split items of the given sizes into windows, skipping items shorter than ``min_item_chars``."""
        max_offsets = np.maximum(sizes - settings.window_chars, 0)
        counts = (sizes >= min_item_chars) * (
            -(-max_offsets // settings.stride_chars) + 1
        )
        item_ids = np.repeat(np.arange(len(sizes)), counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * settings.stride_chars,
            max_offsets[item_ids],
        )
        starts = sizes_to_offsets(sizes)[item_ids] + offsets
        lengths = (sizes - max_offsets)[item_ids]
        budgets = settings.edit_budget(lengths)
        thresholds = lengths + 1 - settings.q * (budgets + 1)
        item_thresholds = np.full(len(sizes), 2**14, np.int16)
        item_thresholds[item_ids] = thresholds
        return cls(
            item_ids,
            starts,
            starts + lengths - settings.q,
            lengths,
            budgets,
            thresholds,
            item_thresholds.repeat(sizes),
        )


def build_index(
    items: Sequence[np.ndarray], settings: MatchSettings
) -> dict[str, np.ndarray]:
    """Build the arrays backing a :class:`WindowIndex` from normalized items.

    Items shorter than ``q`` characters have no q-grams and never match.
    """
    chars, bounds, hashes = NormalizedTexts.of(items, settings.q)
    sizes = np.diff(bounds)
    window_sets = [_Windows.over(sizes, settings, settings.q)]
    if settings.short_window_chars < settings.window_chars:
        window_sets.append(
            _Windows.over(
                sizes, settings.for_short_windows(), settings.short_window_chars + 1
            )
        )

    # Q-grams in the same hash bucket are treated as equal, so collisions can only add candidates.
    grams = concat_ranges(bounds[:-1], np.maximum(sizes - settings.q + 1, 0))
    bits = max(_MIN_BUCKET_BITS, len(grams).bit_length())
    buckets = (hashes[grams] >> 32 - bits).astype(np.int64)
    grams = np.sort(buckets << 32 | grams).astype(np.int32)
    bucket_sizes = np.bincount(buckets, minlength=2**bits)
    return {
        "chars": chars,
        "grams": grams,
        "least_needed": np.minimum.reduce(
            [windows.needed_at for windows in window_sets]
        )[grams],
        "bucket_bounds": sizes_to_offsets(bucket_sizes).astype(np.int32),
        "is_filled": (bucket_sizes > 0).view(np.uint8),
        **{
            f"{i}.{name}": array
            for i, windows in enumerate(window_sets)
            for name, array in windows._asdict().items()
        },
    }


class WindowIndex:
    """A q-gram index over item windows. The backing arrays are read without copying and may be memory-mapped."""

    def __init__(
        self, arrays: Mapping[str, np.ndarray], settings: MatchSettings
    ) -> None:
        self.settings = settings
        self.chars = arrays["chars"]
        self.grams = arrays["grams"]
        self.least_needed = arrays["least_needed"]
        self.bucket_bounds = arrays["bucket_bounds"]
        self.is_filled = arrays["is_filled"].view(bool)
        window_set_ids = [i for i in (0, 1) if f"{i}.items" in arrays]
        self.kinds = [
            _Windows(*(arrays[f"{i}.{name}"] for name in _Windows._fields))
            for i in window_set_ids
        ]
        # Bands sized for the long windows also cover the short ones, so both can reuse the same sorted hits.
        self.band_step = int(settings.edit_budget(settings.window_chars)) + 1
        self.longest_match = settings.window_chars + self.band_step

    def search(self, texts: NormalizedTexts) -> np.ndarray:
        """Return (text, item, start, end, edits) rows for the windows that match within one of the texts.

        Start offsets are approximate and may be off by up to the number of edits.
        """
        matches = [np.zeros((0, 5), np.int64)]
        for start in range(0, len(texts.hashes), _CHARS_PER_BATCH):
            hits = self._hits(
                texts.hashes[start : start + _CHARS_PER_BATCH + self.longest_match]
            )
            for windows, window_chars in zip(
                self.kinds,
                (self.settings.window_chars, self.settings.short_window_chars),
            ):
                window_ids, origins, hit_counts = self._filter(
                    windows, window_chars, hits
                )
                for offset in range(0, len(window_ids), _ALIGNMENTS_PER_BATCH):
                    batch = slice(offset, offset + _ALIGNMENTS_PER_BATCH)
                    matches += self._verify(
                        windows,
                        texts,
                        window_ids[batch],
                        start + origins[batch],
                        hit_counts[batch],
                    )
        return np.concatenate(matches)

    def _hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted candidate q-gram hits, each listed once for both of its overlapping bands.

        Each hit packs the band into the upper 32 bits and the indexed q-gram's position into the lower 32 bits.
        """
        buckets = (hashes >> 33 - len(self.is_filled).bit_length()).astype(np.int64)
        positions = self.is_filled[buckets].nonzero()[0]
        starts = self.bucket_bounds[buckets[positions]]
        sizes = self.bucket_bounds[buckets[positions] + 1] - starts
        hits = [np.zeros(0, np.int64)]
        for batch in slice_by_budget(sizes, _HITS_PER_BATCH):
            batch = slice(
                batch.start,
                positions.searchsorted(positions[batch.stop - 1] + self.longest_match),
            )
            hits.append(
                self._in_busy_bands(
                    positions[batch].repeat(sizes[batch]),
                    concat_ranges(starts[batch], sizes[batch]),
                )
            )
        hits = np.sort(np.concatenate(hits))
        diagonals, grams = np.divmod(hits[find_run_starts(hits)], 2**32)
        band_hits = diagonals // self.band_step << 32 | grams
        return np.sort(np.concatenate([band_hits, band_hits - 2**32]))

    def _in_busy_bands(self, positions: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Return the packed diagonal and q-gram position of each hit whose band reaches the hit threshold.

        Counter collisions can only retain extra hits.
        """
        grams = self.grams[postings]
        num_counters = 2 ** (len(postings).bit_length() + 1)
        diagonals = positions - grams
        half_bands = diagonals // self.band_step & num_counters - 1
        counts = np.bincount(half_bands, minlength=num_counters).astype(np.int32)
        counts += np.maximum(np.roll(counts, 1), np.roll(counts, -1))
        candidates = (counts[half_bands] >= self.least_needed[postings]).nonzero()[0]
        return diagonals[candidates] << 32 | grams[candidates]

    def _filter(
        self, windows: _Windows, window_chars: int, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the windows that reach their q-gram threshold within a band.

        Return their ids, their text offsets along the band's first diagonal, and their hit counts.
        """
        # A window can only qualify if it contains a hit that is closely followed by enough other hits.
        lookahead = np.arange(len(hits)) + windows.needed_at[hits & 0xFFFFFFFF] - 1
        spans = hits.take(lookahead, mode="clip") - hits
        dense = (
            (spans <= window_chars - self.settings.q) & (lookahead < len(hits))
        ).nonzero()[0]
        bands = hits[dense] >> 32
        grams = hits[dense] & 0xFFFFFFFF
        first = windows.last_grams.searchsorted(grams + spans[dense])
        end = windows.starts.searchsorted(grams, "right")
        run_starts = find_run_starts(bands, first, end)
        candidates = np.sort(
            concat_ranges(
                bands[run_starts] << 32 | first[run_starts],
                np.maximum(end - first, 0)[run_starts],
            )
        )
        candidates = candidates[find_run_starts(candidates)]

        bands = candidates >> 32
        window_ids = candidates & 0xFFFFFFFF
        hit_counts = hits.searchsorted(
            bands << 32 | windows.last_grams[window_ids], "right"
        )
        hit_counts -= hits.searchsorted(bands << 32 | windows.starts[window_ids])
        passed = hit_counts >= windows.needed[window_ids]
        return (
            window_ids[passed],
            (windows.starts[window_ids] + bands * self.band_step)[passed],
            hit_counts[passed],
        )

    def _verify(
        self,
        windows: _Windows,
        texts: NormalizedTexts,
        window_ids: np.ndarray,
        origins: np.ndarray,
        hit_counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Align each candidate window with every text that its band overlaps, and yield the matches.

        All edit distance matrices advance together, ``q`` rows at a time. An alignment is pruned once its edits so far,
        plus the q-gram lemma's lower bound for the remainder, exceed its edit budget.
        """
        q = self.settings.q
        width = 2 * self.band_step
        bounds = texts.bounds
        first, last = (
            bounds[1:-1].searchsorted(origins + shift, "right")
            for shift in (0, self.longest_match + width)
        )
        pending = np.stack(
            [window_ids, origins, hit_counts, windows.lengths[window_ids]]
        ).repeat(last - first + 1, axis=1)
        pending = np.vstack([pending, concat_ranges(first, last - first + 1)])
        row = 0
        costs = np.zeros((width, pending.shape[1]), np.int16)
        while pending.size:
            window_ids, origins, hit_counts, lengths, text_ids = pending
            positions = origins + np.arange(row, row + q + width)[:, None]
            in_bounds = (positions >= bounds[text_ids]) & (
                positions < bounds[text_ids + 1]
            )
            text_chars = np.where(
                in_bounds, texts.chars.take(positions, mode="clip"), _NOTHING
            )
            pattern_chars = self.chars.take(
                windows.starts[window_ids] + np.arange(row, row + q)[:, None],
                mode="clip",
            )
            for step in range(q):
                costs = _next_edit_distance_row(
                    costs, text_chars[step : step + width] != pattern_chars[step]
                )
                row = row + 1
                if len(finished := (lengths == row).nonzero()[0]):
                    edits = costs[:, finished].min(axis=0)
                    text_id = text_ids[finished]
                    ends = np.minimum(
                        origins[finished] + row + costs[:, finished].argmin(axis=0),
                        bounds[text_id + 1],
                    )
                    matches = [
                        text_id,
                        windows.items[window_ids[finished]],
                        np.maximum(ends - row, bounds[text_id]),
                        ends,
                        edits,
                    ]
                    yield np.column_stack(matches)[
                        edits <= windows.budgets[window_ids[finished]]
                    ]
            lower_bound = (
                costs.min(axis=0) + np.maximum(lengths - row - hit_counts, 0) // q
            )
            active = (lengths > row) & (lower_bound <= windows.budgets[window_ids])
            pending = pending.compress(active, axis=1)
            costs = costs.compress(active, axis=1)


def _next_edit_distance_row(prev_row: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Compute the next row of a batch of banded edit distance matrices, with one alignment per column.

    Runs of insertions are propagated by a prefix scan that doubles the gap length at each step.
    """
    costs = prev_row + mismatches
    np.minimum(costs[:-1], prev_row[1:] + 1, out=costs[:-1])
    for gap in (1 << power for power in range(len(costs).bit_length())):
        np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
    return costs


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table from each Basic Multilingual Plane code point to its normalized code point."""
    characters = map(chr, range(2**16))
    return np.array(
        [ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters],
        np.uint32,
    )
