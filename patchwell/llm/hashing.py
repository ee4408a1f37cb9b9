"""Hashes of words and word runs, computed on whole arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
SLICE = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_VALUE = mixed(np.arange(1, 257, dtype=U) * U(_FACTOR))


@cache
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, ``2 ** exponent`` of each."""
    both = []
    for base in (_FACTOR, _INVERSE):
        out = np.ones(1, dtype=U)
        while len(out) < 1 << exponent:
            out = np.concatenate([out, out * U(pow(base, len(out), 1 << 64))])
        both.append(out)
    return both[0], both[1]


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums, inverse``: the run from ``a`` to ``b`` hashes to ``(sums[b] - sums[a]) * inverse[a]``."""
    power, inverse = _powers(max(1, len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=U)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return sums, inverse


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values."""
    if len(values) < width:
        return np.empty(0, dtype=U)
    sums, inverse = prefix_hashes(values)
    count = len(values) - width + 1
    return mixed((sums[width:] - sums[:count]) * inverse[:count])


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the runs of bytes that are not ASCII white space."""
    raw = np.frombuffer(data, dtype=np.uint8)
    gap = np.ones(len(raw) + 2, dtype=bool)
    gap[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=U)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        at = starts[first]
        sums, inverse = prefix_hashes(_VALUE[raw[at:ends[last - 1]]])
        a, b = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mixed((sums[b] - sums[a]) * inverse[a])
        first = last
    return starts, ends, hashes


#: Lengths of word stems. Words as long as one of the last two are their own stem, so that longer forms meet them.
PREFIXES = (4, 5, 6)
#: The two low bits of a feature tell a word (0) from a stem of the first, second and third length.
KIND = U(3)
LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


def stem_features(text: str) -> np.ndarray:
    """Hashes of a text's words, also without a final s, and of their first 4, 5 and 6 letters, ignoring case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = np.zeros(len(points) + 2, dtype=bool)
    letter[1:-1] = LETTER[np.minimum(points, 0x2FFF)] | (points >= 0x3000)
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums, inverse = prefix_hashes(points.astype(U) + U(1))
    many = (ends - starts > 3) & (points[ends - 1] == ord("s"))
    starts_of_words, ends_of_words = np.concatenate([starts, starts[many]]), np.concatenate([ends, ends[many] - 1])
    found = [mixed((sums[ends_of_words] - sums[starts_of_words]) * inverse[starts_of_words]) & ~KIND]
    for kind, n in enumerate(PREFIXES, 1):
        stem = starts[ends - starts > n - (kind > 1)]
        found.append(mixed((sums[stem + n] - sums[stem]) * inverse[stem] + U(n)) & ~KIND | U(kind))
    return np.concatenate(found)
