"""Sets of word shingles as sorted 64-bit numbers, and what a similarity join needs of them."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from qalens.llm.words import blocks_of

SKETCH = 2048  # bits of a set's parity sketch
WIDE_SKETCH = 1 << 15  # bits of a second one that only large sets have
LARGE = 3000  # shingles from which the first sketch alone tells too little
SLOTS = 1 << 17  # counters for how common shingles are

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # upper case counts as lower case
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(1 << size.bit_length(), base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A number for each word between ASCII white space, A-Z in lower case."""
    return np.concatenate([np.zeros(0, dtype=np.uint64), *map(_block_hashes, blocks_of(text))])


def _block_hashes(text: bytes) -> np.ndarray:
    letters = np.frombuffer(text, dtype=np.uint8)
    inside = _WORD_BYTE[letters]
    border = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = border[::2], border[1::2]
    power, inverse = _power(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[letters] * power[: len(letters)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The distinct runs of ``width`` words; a shorter text is one run, a text without words has none."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    size = max(1, len(words) - width + 1)
    runs = np.zeros(size, dtype=np.uint64)
    for i in range(min(width, len(words))):
        runs = mixed(runs * np.uint64(_BASE) + words[i : i + size])
    return np.unique(runs)


def slots_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - 17)).astype(np.int64)


def rarest(shingles: np.ndarray, common: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` first shingles in the order that all sets share: rare ones first."""
    return shingles[np.lexsort((shingles, common[slots_of(shingles)]))[:size]]


def sketch(shingles: np.ndarray, bits: int = SKETCH) -> np.ndarray:
    """Parities of the shingles by their lowest bits.

    Two sets' sketches differ in at most as many bits as the sets differ in elements.
    """
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def subset_keys(shingles: np.ndarray, dropped: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and keys of all subsets that lack at most ``dropped`` shingles."""
    spread = mixed(shingles + np.uint64(1))
    whole = spread.sum(dtype=np.uint64)
    sizes, keys = [], []
    for missing in range(dropped + 1):
        chosen = list(combinations(range(len(shingles)), missing))
        chosen = np.array(chosen, dtype=np.int64).reshape(len(chosen), missing)
        keys.append(whole - spread[chosen].sum(axis=1, dtype=np.uint64))
        sizes.append(np.full(len(chosen), len(shingles) - missing))
    return np.concatenate(sizes), np.concatenate(keys).view(np.int64)


def node_of(shingles: np.ndarray) -> int | None:
    """One number for a whole set; an empty set has none."""
    return int(subset_keys(shingles, 0)[1][0]) if len(shingles) else None
