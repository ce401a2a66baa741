"""Many texts as one array of code points, so that numpy handles them together."""

from __future__ import annotations

import functools

import numpy as np

CODE_POINTS = 0x110000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def lower_case() -> np.ndarray:
    """For each code point the one in lower case, where that is a single one."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    for i in range(0x20000):  # letters with case end well before
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


@functools.cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(CODE_POINTS)), bool, CODE_POINTS)


@functools.cache
def white_space() -> np.ndarray:
    """For each code point whether it is white space."""
    return np.fromiter((chr(i).isspace() for i in range(CODE_POINTS)), bool, CODE_POINTS)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points of all texts, each followed by a line break, and where each text ends."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return lower_case()[codes], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    padded = np.zeros(len(inside) + 2, np.int8)
    padded[1:-1] = inside
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, without collisions."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int, factor: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of codes, from prefix sums of a polynomial."""
    size = 1 << int(len(codes) + 1).bit_length()
    powers = _powers(size, int(_FACTOR))
    inverse = _powers(size, pow(int(_FACTOR), -1, 1 << 64))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
