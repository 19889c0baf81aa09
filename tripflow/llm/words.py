"""Words of many texts at once, as 64-bit keys in numpy arrays."""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
#: White space as Unicode defines it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        major = unicodedata.category(chr(point))[0]
        if major == "L":
            kinds[point] = LETTER
        elif major == "N":
            kinds[point] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


#: Bytes that keys are computed of at once; only a longer word takes more memory.
KEYED_BYTES = 2**19


class ByteKeys:
    """Keys of many slices of one byte string, from running sums over its bytes.

    Equal slices have equal keys in every process; different ones differ but
    for chances near 2^-64.
    """

    def __init__(self):
        rng = np.random.default_rng(1)
        self.marks = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.base = int(rng.integers(1, 2**62)) * 2 + 1
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys of the slices [start, end), which are in order and don't overlap."""
        keys = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            begin = starts[first]
            last = max(int(np.searchsorted(ends, begin + KEYED_BYTES, "right")), first + 1)
            keys[first:last] = self._keys(raw[begin:ends[last - 1]], starts[first:last] - begin, ends[first:last] - begin)
            first = last
        return keys

    def _keys(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverses = self.powers, self.inverses
        if len(powers) <= len(raw):
            steps = np.full(max(len(raw), KEYED_BYTES) + 1, self.base, np.uint64)
            steps[0] = 1
            powers = np.cumprod(steps)
            steps[1:] = pow(self.base, -1, 2**64)
            inverses = np.cumprod(steps)
            # Those of a very long word go with it.
            self.powers, self.inverses = powers[:KEYED_BYTES + 1].copy(), inverses[:KEYED_BYTES + 1].copy()
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.marks[raw] * powers[:len(raw)], out=sums[1:])
        keys = (sums[ends] - sums[starts]) * inverses[starts]
        return keys ^ (keys >> np.uint64(32))


@lru_cache(maxsize=1)
def byte_keys() -> ByteKeys:
    return ByteKeys()


def byte_widths(points: np.ndarray) -> np.ndarray:
    """Bytes that each code point takes in UTF-8."""
    return 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)


class Words(NamedTuple):
    """Words of some texts in order: key, number of the text, and bytes [start, end) of ``raw``."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: bytes


def words_of(texts: list[str]) -> Words:
    """Lower-case runs of letters and digits of all texts."""
    texts = [t.lower() for t in texts]
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = character_kinds()[points]
    inside = np.zeros(len(points) + 1, bool)
    np.logical_or(kinds == LETTER, kinds == NUMBER, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    held = np.diff(np.searchsorted(edges[::2], np.cumsum(lengths)), prepend=0)
    raw = joined.encode()
    if len(raw) > len(points):
        widths = byte_widths(points)
        edges = (np.cumsum(widths, dtype=np.int64) - widths)[edges]
    starts, ends = edges[::2], edges[1::2]
    return Words(byte_keys()(np.frombuffer(raw, np.uint8), starts, ends), np.repeat(np.arange(len(texts)), held), starts, ends, raw)
