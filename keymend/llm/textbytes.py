"""Vectorised work on the UTF-8 bytes of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13. Letters A-Z
count as a-z. Words are hashed to 64 bits straight from the column's buffer, so no Python
object is made per word and memory stays proportional to one piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of this many bytes; only a longer single word needs more.
PIECE_BYTES = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n + 1 positions."""
    if len(_powers.get("up", ())) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, ends


def prefix_hash(data: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    up, _ = _power_tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end) from their running hash."""
    _, down = _power_tables(len(running) - 1)
    return mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _word_pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at, last = int(bounds[0]), int(bounds[-1])
    size = PIECE_BYTES
    while at < last:
        end = min(at + size, last)
        piece = data[at:end]
        word = ~_IS_SPACE[piece]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        stops = word.copy()
        stops[:-1] &= ~word[1:]
        cuts = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, end, "left")] - at
        begins[cuts] = word[cuts]
        stops[cuts - 1] = word[cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        if end < last and word[-1] and bounds[np.searchsorted(bounds, end)] != end:
            if len(starts) == 1 and starts[0] == 0:  # one word fills the piece
                size *= 2
                continue
            end = at + int(starts[-1])
            piece, starts, ends = piece[:starts[-1]], starts[:-1], ends[:-1]
        yield starts + at, ends + at, span_hash(prefix_hash(piece), starts, ends)
        at, size = end, PIECE_BYTES


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word of the texts lying between the bounds."""
    parts = [x for x in _word_pieces(data, bounds) if len(x[0])]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return hashes, starts, ends


def text_slices(bounds: np.ndarray, most: int = 8 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `most` bytes, so that a batch is worked off in parts."""
    first = 0
    while first < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1
        end = min(max(end, first + 1), len(bounds) - 1)
        yield first, end
        first = end


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its `width`-word shingles.

    A text of fewer words gives its whole word sequence as its only shingle; one without
    words gives the empty set.
    """
    data, bounds = text_buffer(column)
    for first, end in text_slices(bounds):
        hashes, starts, _ = words(data, bounds[first:end + 1])
        firsts = np.searchsorted(starts, bounds[first:end + 1])
        joined = hashes.copy()
        for k in range(1, width):
            joined[:-k or None] = mix(joined[:-k or None]) + hashes[k:]
        joined = mix(joined)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                found = np.sort(joined[a:b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole) + h
                yield mix(whole)
            else:
                yield hashes[:0]
