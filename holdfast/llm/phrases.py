"""Content-defined chunking of texts into overlapping phrases.

An offset is a boundary if, of the `gap + 1` consecutive n-grams starting there, the first or the last has the minimum
hash (closed syncmers; Edgar, 2021). Boundaries are therefore at most `gap` bytes apart. A phrase extends from one
boundary to the end of the window that determines the next, so identical strings contain identical phrases regardless
of their position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import run_starts, span_hashes
from holdfast.llm.packed import make_records

# `key` is the phrase's hash. `step` is the distance to the next boundary, and `lead` and `trail` are the previous and
# next steps; at either end of a text they extend one byte past it.
PHRASE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("lead", "u1"),
        ("step", "u1"),
        ("trail", "u1"),
    ]
)

_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits texts so that every substring of `length` bytes contains a complete phrase."""

    length: int

    def __post_init__(self):
        if self.length < 4:
            raise ValueError("Repeats must be at least 4 bytes long")

    @property
    def gram(self) -> int:
        return min(self.length // 4, 8)

    @property
    def gap(self) -> int:
        return min((self.length + 1 - self.gram) // 3, 255)

    @property
    def overlap(self) -> int:
        """Size in bytes of the window that determines a boundary. Consecutive phrases overlap by this window."""
        return self.gap + self.gram

    def phrases(self, doc_ids: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
        """Split the texts and return their `PHRASE` records in order."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        data = b"".join([*texts, bytes(self.gap + 8)])
        boundaries = self._cuts(data)
        text_idx = np.searchsorted(ends[:-1], boundaries, side="right")
        remaining = ends[text_idx] - boundaries - self.overlap
        boundaries = boundaries[remaining >= 0]
        text_idx = text_idx[remaining >= 0]
        remaining = remaining[remaining >= 0]

        starts = boundaries - (ends - sizes)[text_idx]
        is_first = run_starts(text_idx)
        is_last = np.roll(is_first, -1)
        prev_steps = np.where(is_first, starts + 1, boundaries - np.roll(boundaries, 1))
        next_steps = np.where(
            is_last, remaining + 1, np.roll(boundaries, -1) - boundaries
        )
        idx = np.flatnonzero(~is_last)
        keys = np.maximum(
            span_hashes(
                np.frombuffer(data, np.uint8),
                boundaries[idx],
                boundaries[idx + 1] + self.overlap,
            ),
            1,
        )
        steps = {
            "lead": prev_steps[idx],
            "step": next_steps[idx],
            "trail": next_steps[idx + 1],
        }
        return make_records(
            PHRASE, key=keys, doc_id=doc_ids[text_idx[idx]], start=starts[idx], **steps
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        # Shifting the multiplier discards the bytes of each 64-bit word that lie beyond the n-gram.
        hashes = (
            words * np.uint64((_MULTIPLIER << 8 * (8 - self.gram)) % (1 << 64)) >> 32
        ).astype(np.uint32)
        rolling_min, width = hashes, 1
        while width <= self.gap:
            shift = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift
        return np.flatnonzero(
            rolling_min == np.minimum(hashes[: -self.gap], hashes[self.gap :])
        )
