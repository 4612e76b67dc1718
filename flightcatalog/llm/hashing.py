"""Hashes of the words of a text, computed a whole text at a time."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer word is read in parts.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


#: Powers of an odd base and of its inverse modulo 2^64: a substring's hash is
#: the difference of two prefix sums, moved to the start.
POWERS = _powers(_BASE)
INVERSES = _powers(pow(_BASE, -1, 1 << 64))
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Letters, digits and every byte of a non-ASCII character belong to words.
_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads any span of a block."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * POWERS[: len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((total[end] - total[start]) * INVERSES[start])


def words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line number of every word, in lower case."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    hashes, lines, at, line = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, 0
    while at < len(data):
        block = data[at : at + BLOCK]
        inside = _WORD[block]
        if inside[-1] and at + BLOCK < len(data) and not inside.all():
            block = block[: np.flatnonzero(~inside)[-1] + 1]
            inside = inside[: len(block)]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        start, end = edges[::2], edges[1::2]
        hashes.append(span_hashes(prefix_sums(block), start, end))
        breaks = np.flatnonzero(block == 10)
        lines.append(line + np.searchsorted(breaks, start))
        at, line = at + len(block), line + len(breaks)
    return np.concatenate(hashes), np.concatenate(lines)


def labelled(values: np.ndarray, part: np.ndarray | None = None) -> np.ndarray:
    """Make repeated values distinct by the number of their occurrence, counted
    in each ``part`` anew if given."""
    keys = values if part is None else part.astype(np.uint64) << np.uint64(40) | values >> np.uint64(24)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if new.all():
        return values
    first = np.flatnonzero(new)
    occurrence = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    out = np.empty_like(values)
    own = values[order]
    out[order] = np.where(occurrence > 0, mixed(own + occurrence.astype(np.uint64)), own)
    return out
