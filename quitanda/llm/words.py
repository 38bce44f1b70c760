"""Split batches of text into words so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quitanda.llm.arrays import (
    binary_array,
    get_binary_buffers,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
)

# Maximum byte length of a cached word. The word's bytes form its key, packed as three uint64s.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_KEY_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64) | 1
)
_VALUES_PER_SLOT = 4


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on whitespace and encode the words. A blank text yields one empty word."""
        word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(get_lengths(word_lists)),
        )


class WordCache:
    """Applies a tokenizer to each word and caches the results in a fixed-size hash table.

    ``compute`` returns a list of integers for each word. Words include their leading whitespace: a
    word starts at any of the ASCII ``spaces`` that follows a visible character, and at any of the
    ``marks`` that follows a Latin letter. The tokenizer must not use context across these
    boundaries.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Sequence[int]]],
        spaces: bytes = b" ",
        marks: bytes = b"",
        slot_bits: int = 20,
    ) -> None:
        self._compute = compute
        self._spaces = np.isin(np.arange(256), list(spaces))
        self._cutters = np.isin(np.arange(256), list(spaces + marks))
        self._shift = 64 - slot_bits
        # Each slot stores a key, followed by the packed offset and length of that word's values.
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._values = np.empty(_VALUES_PER_SLOT * len(self._slots), np.int32)
        self._used = 0

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words and the offsets that delimit each text."""
        data, offsets = get_binary_buffers(texts)
        boundaries = self._cuts(data, offsets)
        keys = _build_prefix_keys(data, boundaries)
        is_cacheable = np.diff(boundaries) <= _KEY_BYTES
        slots = (keys @ _KEY_HASH_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        is_hit = np.logical_and.reduce(
            [is_cacheable, *(entries[:, i] == keys[:, i] for i in range(3))]
        )
        spans = entries[:, 3].astype(np.int64)
        misses = np.flatnonzero(~is_hit)

        new_words = binary_array(data, boundaries).take(misses).dictionary_encode()
        computed = list(
            self._compute(new_words.dictionary.cast(pa.large_string()).to_pylist())
        )
        spans[misses] = self._append(computed)[new_words.indices.to_numpy()]
        to_cache = misses[is_cacheable[misses]]
        self._slots[slots[to_cache]] = np.column_stack(
            [keys[to_cache], spans[to_cache].view(np.uint64)]
        )

        counts = spans & 0xFFFFFFFF
        values = self._values[concat_ranges(spans >> 32, counts)]
        if self._used > _VALUES_PER_SLOT * len(self._slots):
            self._slots[:], self._used = 0, 0
        return values, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self._cutters.take(data))
        prev1, prev2, prev3 = (
            data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
        )
        # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
        may_follow_space = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        # U+00C0 to U+00FF are all letters, except U+00D7 and U+00F7.
        lowered = prev1 | 0x20
        follows_letter = (lowered - ord("a") < 26) | (
            (prev2 == 0xC3) & (lowered != 0xB7)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            self._spaces.take(data[candidates]), ~may_follow_space, follows_letter
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _append(self, sequences: list[Sequence[int]]) -> np.ndarray:
        """Append sequences to the value buffer and return ``offset << 32 | length`` for each."""
        counts = np.fromiter(map(len, sequences), np.int64)
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._values):
            self._values = np.pad(self._values, (0, offsets[-1] - len(self._values)))
        self._values[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(sequences), np.int32
        )
        self._used = offsets[-1]
        return offsets[:-1] << 32 | counts


def _build_prefix_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Build a fixed-width cache key from each word's prefix.

    UTF-8 never contains byte 255, so inverted bytes cannot be confused with the zero padding.
    """
    padded = np.pad(~data, (0, _KEY_BYTES))
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = windows[boundaries[:-1]].view(np.uint64).reshape(-1, 3)
    return keys & _KEY_MASKS.take(np.diff(boundaries), axis=0, mode="clip")
