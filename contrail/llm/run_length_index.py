"""A run-compressed Burrows-Wheeler index of short blocks, for finding long repeats."""

from __future__ import annotations

import numpy as np

_SEPARATOR = 0xFF  # never part of UTF-8
#: Matches are told apart up to this length; blocks must be shorter.
LONGEST = 511


class RunLengthIndex:
    """Runs of the transform of some blocks, with the text positions at run ends.

    Suffixes are sorted by their first 512 bytes, by doubling: ranks of
    prefixes of 8 bytes give ranks of 16, and so on; each set of ranks replaces
    the one before it.  Only where the preceding byte changes from one suffix to
    the next, at a run's end, are the two positions kept.  Everywhere else the longest match of a position is that of
    the position before it less one byte.
    """

    def __init__(self, blocks: list[bytes]) -> None:
        joined = b"\xff" + b"\xff".join(blocks) + b"\xff" * (2 * LONGEST + 16)
        self.text = np.frombuffer(joined, np.uint8)
        sizes = np.fromiter(map(len, blocks), np.int64, len(blocks))
        self.starts = 1 + np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        self.stops = self.starts + sizes
        self.size = size = int(self.stops[-1]) + 1
        self.words = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
        width, rank = 8, _ranked(np.ndarray((len(joined) - 7,), ">u8", joined, strides=(1,)).astype(np.uint64))
        while width <= LONGEST:
            pairs = rank.astype(np.int64)
            pairs <<= 32
            pairs[:-width] |= rank[width:]
            rank, width = _ranked(pairs), 2 * width
        del pairs
        order = np.argsort(rank[:size])
        del rank
        before = self.text[order - 1]
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == _SEPARATOR))
        self.upper, self.lower = order[ends], order[ends + 1]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, up to the longest match."""
        length = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for at in range(0, LONGEST + 1, 8):
            going = going[self.words[a[going] + at] == self.words[b[going] + at]]
            if not len(going):
                break
            length[going] += 8
        more = np.ones(len(a), bool)
        for _ in range(7):
            more &= self.text[a + length] == self.text[b + length]
            length += more
        return length

    def repeats(self, least: int) -> list[list[tuple[int, int]]]:
        """For each block, the spans covered by strings of ``least`` bytes that occur elsewhere."""
        common = self._common(self.upper, self.lower)
        far = common >= least
        upper, lower, common = self.upper[far], self.lower[far], common[far]
        reach = np.zeros(self.size, np.int64)
        for at in (upper, lower):
            stop = np.minimum(at + common, self.stops[np.searchsorted(self.starts, at, side="right") - 1])
            long = (stop - at >= least) & (at > 0)
            np.maximum.at(reach, at[long], stop[long])
        # Streamed from left to right: how far the longest match so far still reaches.
        inside = np.maximum.accumulate(reach) > np.arange(self.size)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        spans: list[list[tuple[int, int]]] = [[] for _ in self.starts]
        blocks = np.searchsorted(self.starts, edges[::2], side="right") - 1
        for block, start, stop in zip(blocks.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            spans[block].append((start - int(self.starts[block]), stop - int(self.starts[block])))
        return spans


def _ranked(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones; ``values`` is used up."""
    order = np.argsort(values)
    values[:] = values[order]
    place = np.zeros(len(values), np.int32)
    np.cumsum(values[1:] != values[:-1], out=place[1:])
    rank = np.empty(len(values), np.int32)
    rank[order] = place
    return rank
