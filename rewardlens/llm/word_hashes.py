"""Hash every word and every run of words of many texts at once with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93          # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xA24BAED4963EE407)

#: Bytes that end a word: space and the control characters tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    values = values + _MIX
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(separators: bytes = WHITE_SPACE) -> np.ndarray:
    """A 64-bit value for each byte: zero for separators, equal for A-Z and a-z."""
    values = mixed(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``, from the values of all bytes, which are changed."""
    up, down = _powers(1 << max(19, int(len(values) - 1).bit_length()))
    values *= up[:len(values)]
    return mixed(np.add.reduceat(values, starts) * down[starts])


def hash_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block of texts, A-Z taken as a-z.

    Returns the 64-bit hashes in order, and for each text the position of its
    first word (with the number of words at the end).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = byte_values()[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return hash_runs(values, starts), np.searchsorted(starts, offsets)


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one run, all its words; a text without words has none.
    """
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for offset in range(size):
        runs = runs * _STEP + words[offset:offset + len(runs)]
    runs = mixed(runs)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for place in range(start, end):
                whole = whole * _STEP + words[place]
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
