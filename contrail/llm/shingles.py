"""Sets of hashed word shingles, and their circulant MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Elements are hashed to this many places before they are permuted.
PLACES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and where each text's words begin (and end).

    Words stand between blanks, A-Z lower-cased; null texts have none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    each = distinct[coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)]
    offsets = split.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    # Splitting leaves an empty word where a text starts or ends with a blank.
    real = each != np.uint64(xxhash.xxh3_64_intdigest(""))
    before = np.concatenate([[0], np.cumsum(real)])
    return each[real], before[offsets - offsets[0]]


def shingle_sets(texts: pa.Array, size: int = 3) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer words than ``size`` has one shingle, its whole sequence;
    one without words has none.
    """
    each, offsets = word_hashes(texts)
    out = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        width = min(size, stop - start)
        count = stop - start - width + 1 if width else 0
        h = np.full(count, width, np.uint64)
        for k in range(width):
            h = mixed(h + each[start + k:start + k + count])
        out.append(np.unique(h))
    return out


class CirculantMinHash:
    """MinHash with two permutations in place of one for each coordinate.

    The first permutation shuffles the places of the elements.  Coordinate k
    is the smallest value of the second permutation, shifted circularly by k,
    over the set.  The shifts of one element lie side by side in memory.
    """

    def __init__(self, bands: int, rows: int, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.first = random.permutation(PLACES).astype(np.uint32)
        second = random.permutation(PLACES).astype(np.uint32)
        around = np.concatenate([second, second[:bands * rows - 1]])
        self.shifts = np.lib.stride_tricks.sliding_window_view(around, bands * rows)

    def signature(self, elements: np.ndarray) -> np.ndarray:
        places = self.first[(elements & np.uint64(PLACES - 1)).astype(np.int64)]
        least = self.shifts[places[:4096]].min(axis=0)
        for start in range(4096, len(places), 4096):
            np.minimum(least, self.shifts[places[start:start + 4096]].min(axis=0), out=least)
        return least

    def band_keys(self, elements: np.ndarray) -> np.ndarray:
        """One 64-bit key per band; two sets meet in a band where its rows agree."""
        rows = self.signature(elements).reshape(self.bands, self.rows).astype(np.uint64)
        key = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            key = mixed(key + rows[:, k])
        return key.view(np.int64)
