"""Helpers for functions that work on many texts or sequences at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text handled together: enough to keep array operations
#: efficient, few enough to bound a task's memory.
BLOCK_CHARS = 4_000_000


def text_blocks(batch: pa.Array, most: int = BLOCK_CHARS) -> Iterator[list]:
    """The texts (or their bytes) of a batch in order, in lists of at most ``most`` bytes.

    A longer text gets a list of its own; a null counts as the empty text.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False))
    at, empty = 0, b"" if pa.types.is_binary(batch.type) else ""
    while at < len(batch):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield [t or empty for t in batch.slice(at, stop - at).to_pylist()]
        at = stop


class Lockstep:
    """Order for going through many sequences at once, one element at a time.

    ``lengths`` are those of sequences stored one after another. Step ``t``
    visits element ``t`` of every sequence that is long enough; sequences are
    ordered by falling length, so those still running are a prefix.
    """

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        self.order = np.argsort(-lengths, kind="stable")
        self.starts, ordered = starts[self.order], lengths[self.order]
        self.steps = int(ordered[0]) if len(ordered) else 0
        self.running = np.searchsorted(-ordered, -np.arange(self.steps), side="left")

    def at(self, t: int) -> np.ndarray:
        """Storage positions of the elements visited in step ``t``."""
        return self.starts[: self.running[t]] + t
