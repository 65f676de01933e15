"""Words of many texts at once, as 64-bit hashes computed on whole byte buffers.

A word is a run of bytes other than space and 0x09-0x0D; on request, ASCII
punctuation inside it is a word of its own. Python touches no single word: a
buffer's words are hashed together as polynomials over its bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

WINDOW = 1 << 20  # bytes hashed together; a longer word is hashed on its own

# Classes of bytes: 0 white space, 1 part of a word, 2 punctuation where it stands alone.
PLAIN = np.ones(256, np.uint8)
PLAIN[[0x20, *range(0x09, 0x0E)]] = 0
PUNCTUATED = PLAIN.copy()
PUNCTUATED[[ord(c) for c in string.punctuation]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, built on first use."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(WINDOW + 1, base, np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def spans(data: np.ndarray, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in a byte array."""
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = classes[data]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1])
    return edges[kinds[edges + 1] > 0], edges[kinds[edges] > 0]


def hash_window(data: np.ndarray, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in a byte array of at most a window or a single word."""
    starts, ends = spans(data, classes)
    if len(data) > WINDOW:  # one word longer than a window
        return np.array([xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(starts, ends)], np.uint64), starts, ends
    power, inverse = _power_tables()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts]), starts, ends


def windows(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of at most a window, cut at white space; longer words alone."""
    at = 0
    while len(data) - at > WINDOW:
        piece = data[at : at + WINDOW]
        cut = max(piece.rfind(c) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) + 1
        if not cut:
            ends = [data.find(c, at + WINDOW) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")]
            cut = min((e for e in ends if e >= 0), default=len(data)) - at
        yield data[at : at + cut]
        at += cut
    yield data[at:]


def hashed_words(texts: Iterable[str | None], classes: np.ndarray = PLAIN) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order (A-Z lower-cased first)."""

    def flush(group: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(group), np.uint8)
        h, starts, _ = hash_window(_LOWER[data], classes)
        ends = np.cumsum([len(g) + 1 for g in group])
        yield from np.split(h, np.searchsorted(starts, ends[:-1]))

    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) + 1 > WINDOW:
            yield from flush(group)
            group, size = [], 0
        if len(data) >= WINDOW:
            yield np.concatenate([h for piece in windows(data) for h in flush([piece])])
        else:
            group.append(data)
            size += len(data) + 1
    if group:
        yield from flush(group)
