"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search.

The low bits of each value are bit-packed. The high part is unary-coded: value ``i`` sets bit ``high + i``. This takes
about ``2 + log2(largest / count)`` bits per value. A skip table stores every ``RUN_LENGTH``-th value and its offset, so
a query seeks to its run and decodes only that run. Queries that fall in the same run share one scan.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from fareguard.llm.arrays import sizes_to_offsets, concat_ranges

RUN_BITS = 7
RUN_LENGTH = 2**RUN_BITS


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode a non-empty ascending sequence of integers in [0, 2^56) as the arrays that :class:`EliasFano` reads."""
    low_bits = max(1, (int(values[-1]) // len(values)).bit_length() - 1)
    runs = np.pad(values, (0, -len(values) % RUN_LENGTH), "edge").reshape(
        -1, RUN_LENGTH
    )
    low_bytes = runs.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
    low = np.packbits(
        np.unpackbits(low_bytes, axis=1, count=low_bits, bitorder="little"),
        bitorder="little",
    )

    bit_positions = runs >> low_bits
    bit_positions += np.arange(RUN_LENGTH) - bit_positions[:, :1]
    run_offsets = sizes_to_offsets(bit_positions[:, -1] // 8 + 1)
    high = np.zeros(8 * run_offsets[-1], bool)
    high[bit_positions + 8 * run_offsets[:-1, None]] = True
    return {
        "shape": np.array([len(values), low_bits]),
        "low": low,
        "high": np.packbits(high),
        "lasts": runs[:, -1].copy(),
        "places": run_offsets.astype(np.min_scalar_type(run_offsets[-1])),
    }


class EliasFano:
    """An encoded sequence, read in place from arrays that may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray], prefix: str = "") -> None:
        self.count, self.low_bits = arrays[f"{prefix}shape"].tolist()
        self.high, self.lasts, self.places = (
            arrays[prefix + name] for name in ("high", "lasts", "places")
        )
        self.low = arrays[f"{prefix}low"].reshape(len(self.lasts), -1)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        run_ids = indices >> RUN_BITS
        runs, values = self._scan(run_ids)
        n_skipped = np.zeros(len(self.lasts), np.int64)
        n_skipped[runs] = (runs - np.arange(len(runs))) * RUN_LENGTH
        return values[indices - n_skipped[run_ids]]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each target, and whether it is an exact match."""
        runs, values = self._scan(self.lasts[:-1].searchsorted(targets))
        positions = values[:-1].searchsorted(targets)
        indices = runs[positions >> RUN_BITS] << RUN_BITS | positions & RUN_LENGTH - 1
        indices[targets > self.lasts[-1]] = self.count
        return indices, values[positions] == targets

    def _scan(self, run_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the requested runs. Return their distinct ids and their concatenated values."""
        is_requested = np.zeros(len(self.lasts), bool)
        is_requested[run_ids] = True
        runs = is_requested.nonzero()[0]
        starts, ends = (self.places[runs + step].astype(np.int64) for step in (0, 1))
        values = (
            np.unpackbits(self.high[concat_ranges(starts, ends - starts)])
            .view(bool)
            .nonzero()[0]
            .reshape(-1, RUN_LENGTH)
        )
        values -= np.arange(RUN_LENGTH)
        values += (self.lasts[runs, None] >> self.low_bits) - values[:, -1:]
        values <<= self.low_bits

        # Eight values fill a whole number of bytes, so every eighth value has the same bit offset within its byte.
        values = values.reshape(-1, 8)
        low = np.append(self.low[runs], np.zeros(64, np.uint8))
        for lane, bit_offset in enumerate(range(0, 8 * self.low_bits, self.low_bits)):
            words = np.ndarray(
                len(values), "<i8", low, offset=bit_offset // 8, strides=self.low_bits
            )
            values[:, lane] |= words >> bit_offset % 8 & 2**self.low_bits - 1
        return runs, values.ravel()
