"""Hashed word and character n-gram features of whole texts, computed on byte arrays.

All texts of a chunk are laid end to end, so every step is one vector
operation over the chunk. A character n-gram is a run of ``n`` characters that
does not cross a text's end; its feature number is a multiplicative hash into
``2 ** BITS`` buckets.
"""

from __future__ import annotations

import numpy as np

BITS = 16
BUCKETS = 1 << BITS

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)
# Powers of an odd number, for hashing the bytes of a word by their position in it.
_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, dtype=np.uint64))


def _bucket(h: np.ndarray, salt: int) -> np.ndarray:
    return (((h + np.uint64(salt)) * _MIX) >> np.uint64(64 - BITS)).astype(np.int32)


def joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces as one byte array, each preceded and followed by a blank, and each byte's piece number."""
    data = np.frombuffer(b"".join(b" %b " % p for p in pieces), dtype=np.uint8)
    lengths = np.fromiter((len(p) + 2 for p in pieces), dtype=np.int64, count=len(pieces))
    return data, np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)


def characters(data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each UTF-8 character, made of its bytes, and the piece it belongs to."""
    follows = (data & 0xC0) == 0x80
    if not follows.any():
        return data, owner
    first = np.flatnonzero(~follows)
    chars = data[first].astype(np.uint32)
    more = np.arange(len(first))  # characters that may have a further byte
    for k in range(1, 4):
        at = first[more] + k
        more = more[(at < len(data)) & follows[np.minimum(at, len(data) - 1)]]
        chars[more] = (chars[more] << np.uint32(8)) | data[first[more] + k]
    return chars, owner[first]


def char_ngrams(chars: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of ``n`` characters, and the piece each belongs to."""
    m = len(chars) - n + 1
    if m <= 0:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    h = chars[:m].astype(np.uint64)
    for k in range(1, n):
        h = h * _STEP + chars[k:k + m]
    inside = owner[:m] == owner[n - 1:]
    return _bucket(h, n)[inside], owner[:m][inside]


def words(data: np.ndarray, owner: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words (runs without ASCII white space) and of all pairs of neighbours, and each one's piece.

    A pair is hashed by the difference of its words' numbers, so all pairs of equal words share one bucket.
    """
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(blank.astype(np.int8), prepend=1))
    # Every piece starts and ends with a blank, so edges alternate: word start, word end.
    starts, ends = edge[0::2], edge[1::2]
    if not len(starts):
        return []
    lengths = ends - starts
    bytes_at = np.flatnonzero(~blank)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(bytes_at)) - np.repeat(first, lengths)
    h = np.add.reduceat((data[bytes_at].astype(np.uint64) + _STEP) * _POWERS[place & 63], first)
    of = owner[starts]
    beside = np.flatnonzero(of[1:] == of[:-1])
    return [(_bucket(h, 0), of), (_bucket(h[beside + 1] - h[beside], 99), of[beside])]


def sparse_counts(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and how often each occurs."""
    counts = np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]
