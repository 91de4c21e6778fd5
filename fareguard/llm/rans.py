"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Token ``i`` of a block is assigned to state ``i mod lanes``, so one vectorized operation advances all states by a step.
The 64-bit states are renormalized through a shared stream of 32-bit words. Every ``SEGMENT_STEPS`` steps, a checkpoint
records the states and the stream offset, so that the segments of a block can be decoded independently or in parallel.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from fareguard.llm.arrays import sizes_to_offsets
from fareguard.llm.tokenizing import ids_crc32

PRECISION_BITS = 20
MAX_LANES = 512
SEGMENT_STEPS = 512

_PRECISION = np.uint64(PRECISION_BITS)
_WORD_BITS = np.uint64(32)
_LOWEST_STATE = np.uint64(2**31)


class CorruptBlockError(ValueError):
    """Raised when stored tokens do not match their checksum."""


class EncodedTokens(NamedTuple):
    """An encoded token sequence. ``states``, ``positions`` and ``checksums`` have one row per segment."""

    count: int
    states: np.ndarray
    positions: np.ndarray
    checksums: np.ndarray
    words: np.ndarray

    @property
    def segment_tokens(self) -> int:
        """The number of tokens per segment. The last segment may be shorter."""
        return self.states.shape[1] * SEGMENT_STEPS


class FrequencyTable:
    """Token frequencies quantized to a total of ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = sizes_to_offsets(frequencies)[:-1].astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Give each observed id one slot, then allocate the rest by count using the largest remainder method."""
        observed = counts > 0
        free_slots = 2**PRECISION_BITS - int(observed.sum())
        if free_slots < 0:
            raise ValueError(f"At most {2**PRECISION_BITS} different ids can be coded")
        scaled_counts = counts * (free_slots / max(1, counts.sum()))
        frequencies = scaled_counts.astype(np.int64) + observed
        ids_by_remainder = np.flatnonzero(observed)[
            np.argsort(-(scaled_counts[observed] % 1), kind="stable")
        ]
        frequencies[ids_by_remainder[: 2**PRECISION_BITS - frequencies.sum()]] += 1
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> EncodedTokens:
        """Encode a non-empty token sequence. Steps are processed in reverse so that decoding runs forwards."""
        lanes = min(MAX_LANES, -(-len(ids) // SEGMENT_STEPS))
        frequencies = self.frequencies[ids]
        first_slots = self.first_slots[ids]
        if not frequencies.all():
            raise ValueError("The frequency table has no slot for one of the ids")
        states = np.full(lanes, _LOWEST_STATE)
        segment_size = lanes * SEGMENT_STEPS
        emitted, word_count, checkpoints = [], 0, []
        for start in reversed(range(0, len(ids), lanes)):
            frequency = frequencies[start : start + lanes]
            state = states[: len(frequency)]
            renorm_lanes = (
                state >= frequency << np.uint64(63 - PRECISION_BITS)
            ).nonzero()[0]
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << _PRECISION)
                + remainder
                + first_slots[start : start + lanes]
            )
            word_count += len(renorm_lanes)
            if start % segment_size == 0:
                checkpoints.append(
                    (
                        states.copy(),
                        word_count,
                        ids_crc32(ids[start : start + segment_size]),
                    )
                )
        checkpoint_states, remaining_words, checksums = map(
            np.array, zip(*reversed(checkpoints))
        )
        words = np.concatenate(emitted[::-1]).astype(np.uint32)
        return EncodedTokens(
            len(ids), checkpoint_states, word_count - remaining_words, checksums, words
        )

    def decode(
        self, encoded: EncodedTokens, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the tokens in ``[start, end)``. Only the covering segments are decoded, in parallel, and verified."""
        end = encoded.count if end is None else end
        segment_size = encoded.segment_tokens
        first = start // segment_size
        last = -(-end // segment_size)
        segments, lanes = encoded.states[first:last].shape
        states = encoded.states[first:last].flatten()
        positions = encoded.positions[first:last].astype(np.int64)
        steps = min(SEGMENT_STEPS, -(-(encoded.count - first * segment_size) // lanes))
        ids = np.empty((segments, steps, lanes), np.uint32)
        lane_bounds = np.arange(segments + 1) * lanes
        # Lanes that run past the last token read this padding, and their output is truncated below.
        words = np.append(encoded.words, np.uint32(0))
        for step in range(steps):
            slots = states & np.uint64(2**PRECISION_BITS - 1)
            symbols = self._owners[slots.view(np.int64)].astype(np.int64)
            ids[:, step] = symbols.reshape(segments, lanes)
            states = (
                self.frequencies[symbols] * (states >> _PRECISION)
                + slots
                - self.first_slots[symbols]
            )
            renorm_lanes = (states < _LOWEST_STATE).nonzero()[0]
            bounds = renorm_lanes.searchsorted(lane_bounds)
            counts = bounds[1:] - bounds[:-1]
            read_offsets = (positions - bounds[:-1]).repeat(counts) + np.arange(
                len(renorm_lanes)
            )
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
                read_offsets, mode="clip"
            )
            positions += counts
        ids = ids.ravel()[: encoded.count - first * segment_size]
        for segment in range(segments):
            if (
                ids_crc32(ids[segment * segment_size : (segment + 1) * segment_size])
                != encoded.checksums[first + segment]
            ):
                raise CorruptBlockError(
                    f"Segment {first + segment} does not match its checksum"
                )
        return ids[start - first * segment_size : end - first * segment_size]

    @cached_property
    def _owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))
