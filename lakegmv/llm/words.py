"""Words of many texts as 64-bit hashes, found by numpy for many words at a time."""

from __future__ import annotations

import numpy as np

SLICE = 1 << 16  # bytes
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_IN_WORDS = bytes(b > 127 or chr(b).isalnum() or chr(b) == "_" for b in range(256))


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = (_powers(f, SLICE + 1) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def _in_words(octets: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: letters, digits and underscores of any script, but not its punctuation."""
    inside = np.frombuffer(octets.tobytes().translate(_IN_WORDS), dtype=bool).copy()
    if len(octets) and octets.max() > 127:
        pair = octets[:-1].astype(np.uint16) << 8 | octets[1:]
        two = np.flatnonzero((pair >= 0xC280) & (pair <= 0xC2BF) & (pair != 0xC2AA) & (pair != 0xC2B5) & (pair != 0xC2BA))
        three = np.flatnonzero((pair == 0xE280) | (pair == 0xE281) | (pair == 0xE380))
        for at in (two, two + 1, three, three + 1, three[three + 2 < len(octets)] + 2):
            inside[at] = False
    return inside


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, text after text, and how many each text has.

    A word's hash is a polynomial over its bytes, taken from running sums, so that no word is looked at by itself. Words
    of over 64 KB count as several.
    """
    lowered = [(t or "").lower().encode(errors="replace") for t in texts]
    whole = np.frombuffer(b"\n".join([*lowered, b""]), dtype=np.uint8)
    found, ends = [], []
    at = 0
    while at < len(whole):
        octets = whole[at:at + SLICE]
        inside = _in_words(octets)
        if at + SLICE < len(whole):  # end where neither a word nor a character is cut in two, if there is such a place
            gaps = np.flatnonzero(~inside & (whole[at + 1:at + SLICE + 1] & 0xC0 != 0x80))
            if len(gaps):
                octets, inside = octets[:gaps[-1] + 1], inside[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(octets) + 1, dtype=np.uint64)
        np.cumsum((octets + np.uint64(1)) * _UP[:len(octets)], out=sums[1:])
        found.append(_mixed((sums[last] - sums[first]) * _DOWN[first]))
        ends.append(last + at)
        at += len(octets)
    sizes = np.fromiter((len(t) + 1 for t in lowered), dtype=np.int64, count=len(texts))
    words, ends = np.concatenate(found), np.concatenate(ends)
    return words, np.diff(np.searchsorted(ends, np.cumsum(sizes), side="left"), prepend=0)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of so many neighbouring words."""
    total = np.zeros(max(len(words) - length + 1, 0), dtype=np.uint64)
    for k in range(length):
        total = _mixed(total + words[k:k + len(total)])
    return total
