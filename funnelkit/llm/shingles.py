"""Hashes of the words and the five-word shingles of a text, computed on whole arrays.

A-Z count as lower case and words are separated by ASCII white space. Words and shingles
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
WIDTH = 5
#: Bytes hashed at a time.
_PIECE = 1 << 20

_rng = np.random.default_rng(20_240)
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _rng.integers(1, 2**62, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences between 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, dtype=np.uint64)]))


_UP = _powers(_BASE, _PIECE)
_DOWN = _powers(np.uint64(pow(int(_BASE), -1, 2**64)), _PIECE)


def _word_hashes(piece: np.ndarray) -> np.ndarray:
    """A word's hash is a polynomial in its letters' random values: the difference of two
    prefix sums, brought back to the word's start."""
    edge = np.diff(np.concatenate([[True], _SPACE[piece], [True]]).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = (_UP, _DOWN) if len(piece) <= _PIECE else (_powers(_BASE, len(piece)), _powers(_DOWN[1], len(piece)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTER[piece] * up[:len(piece)], dtype=np.uint64)])
    return mixed((sums[end] - sums[start]) * down[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, in order."""
    data, found, at = np.frombuffer(text, np.uint8), [], 0
    while len(data) - at > _PIECE:  # cut a long text at white space
        spaces = np.flatnonzero(_SPACE[data[at:at + _PIECE]])
        end = at + (int(spaces[-1]) + 1 if len(spaces) else _next_space(data, at + _PIECE) - at)
        found.append(_word_hashes(data[at:end]))
        at = end
    return np.concatenate([*found, _word_hashes(data[at:])])


def _next_space(data: np.ndarray, at: int) -> int:
    rest = np.flatnonzero(_SPACE[data[at:]])
    return at + int(rest[0]) if len(rest) else len(data)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``WIDTH`` words; of fewer words, one for the whole sequence."""
    if len(words) == 0:
        return words
    width = min(WIDTH, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _PLACE[i]
    return mixed(total)


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    found = shingle_hashes(word_hashes(text))
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def resemblance(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common, len(both) - common
