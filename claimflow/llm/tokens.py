"""Whole texts as arrays of 64-bit word hashes, a batch of rows at a time.

A word is a run of bytes other than separators, with A to Z lower-cased. Separators are
space and the controls 0x09 to 0x0D, or, for words without punctuation, all of ASCII but
letters and digits. Hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bytes of text hashed at a time; bounds the memory of a task whatever the text lengths.
PIECE_BYTES = 1 << 20

_LOWERED = bytes.maketrans(UPPER.encode(), LOWER.encode())
# For each byte, whether it belongs to a word.
SPACED = bytes(0 if b == 0x20 or 0x09 <= b <= 0x0D else 1 for b in range(256))
LETTERS = bytes(1 if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256))
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Hashed words of the rows ``first`` to ``first + len(ends)`` of a batch."""

    first: int
    hashes: np.ndarray  # uint64, all rows one after the other
    starts: np.ndarray  # per row, the position of its first word
    ends: np.ndarray  # per row, the position after its last word
    at: np.ndarray  # per word, the byte where it begins in its row's text


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a permutation of the 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x



_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, PIECE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_piece(data: np.ndarray, offsets: np.ndarray, kind: bytes, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in ``data``; no word crosses one of the ``offsets``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    raw = data.tobytes()
    inside = np.frombuffer(raw.translate(kind), dtype=np.bool_)
    lowered = np.frombuffer(raw.translate(_LOWERED), dtype=np.uint8)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[offsets < len(data)]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    up, down = _power_tables(len(data))
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[lowered] * up, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts


def _hash_long(data: np.ndarray, kind: bytes, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of the words of one long text, cut between words into pieces."""
    found, begin = [], 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        while end < len(data) and kind[data[end]]:
            end += 1
        hashes, at = _hash_piece(data[begin:end], np.zeros(1, np.int64), kind, prefix)
        found.append((hashes, at + begin))
        begin = end
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def hashed_words(texts: pa.Array, kind: bytes = SPACED, prefix: int = 0) -> Iterator[Words]:
    """Hash the words of all rows, in groups of rows of about ``PIECE_BYTES`` of text.

    ``kind`` tells which bytes belong to words. With ``prefix``, only that many bytes of each
    word are hashed.
    """
    data, offsets = text_bytes(texts)
    row, n = 0, len(texts)
    while row < n:
        stop = min(int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1, n)
        if stop <= row:
            hashes, at = _hash_long(data[offsets[row] : offsets[row + 1]], kind, prefix)
            yield Words(row, hashes, np.zeros(1, np.int64), np.array([len(hashes)]), at)
            row += 1
            continue
        cuts = offsets[row : stop + 1] - offsets[row]
        hashes, at = _hash_piece(data[offsets[row] : offsets[stop]], cuts, kind, prefix)
        bounds = np.searchsorted(at, cuts)
        yield Words(row, hashes, bounds[:-1], bounds[1:], at - np.repeat(cuts[:-1], np.diff(bounds)))
        row = stop


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each position; the last ``n - 1`` positions have none."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        out *= np.uint64(_BASE)
        out += hashes[i : i + size]
        out ^= out >> np.uint64(29)
    return mix(out)
