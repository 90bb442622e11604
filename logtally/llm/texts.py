"""Whole Arrow string columns as byte arrays: slices by size, words and word hashes.

The functions here run inside Arrow-based Spark functions. They work on the
UTF-8 buffer of a column at once, so the cost per word is a few numpy steps
and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; bounds the temporary arrays.
SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def _letters(keep) -> np.ndarray:
    return np.array([keep(b) for b in range(256)], dtype=bool)


#: Bytes of words that end at a space, tab or line break.
BETWEEN_SPACES = _letters(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes of words made of digits, letters and everything beyond ASCII.
LETTERS_AND_DIGITS = _letters(lambda b: b >= 0x80 or chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = x.astype(_U64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> _U64(shift)
        x *= _U64(factor)
    x ^= x >> _U64(31)
    return x


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values; the same on every machine."""
    return mix((np.arange(1, n + 1, dtype=_U64) + _U64(salt << 32)) * _U64(_BASE))


_BYTE_VALUES = seeds(256, 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=_U64)
    out[1:] = _U64(base)
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    """Powers 0 .. SLICE_BYTES of ``base`` modulo 2**64, made once per process."""
    if base not in _POWERS:
        _POWERS[base] = _powers(base, SLICE_BYTES + 1)
    return _POWERS[base]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    A single longer text forms a slice of its own.
    """
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not n:
        return raw[:0], np.zeros(1, np.int64)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, letters: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and the first word's index of each text.

    A word is a longest run of bytes that ``letters`` marks; with ``lower``,
    A-Z count as a-z. The words of text t are ``hashes[first[t]:first[t + 1]]``.
    """
    raw, offsets = buffer_of(texts)
    inside = letters[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(raw), dtype=bool)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(len(raw), dtype=bool)
    after[-1:], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return _hash_spans(_LOWER[raw] if lower else raw, starts, ends), np.searchsorted(starts, offsets)


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash modulo 2**64 of each span of bytes."""
    power, inverse = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))
    out = np.empty(len(starts), dtype=_U64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        if ends[at] - low > SLICE_BYTES:
            out[at] = _hash_long(raw[low : ends[at]])
        else:
            part = _BYTE_VALUES[raw[low : ends[to - 1]]]
            part *= power[: len(part)]
            sums = np.zeros(len(part) + 1, dtype=_U64)
            np.cumsum(part, out=sums[1:])
            s, e = starts[at:to] - low, ends[at:to] - low
            out[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mix(out)


def _hash_long(word: np.ndarray) -> np.uint64:
    """The same hash for a word longer than a slice, piece by piece."""
    power, total, factor = _power_table(_BASE), 0, 1
    for i in range(0, len(word), SLICE_BYTES):
        piece = _BYTE_VALUES[word[i : i + SLICE_BYTES]]
        total += factor * int((piece * power[: len(piece)]).sum(dtype=_U64))
        factor = factor * pow(_BASE, SLICE_BYTES, 1 << 64) % (1 << 64)
    return _U64(total % (1 << 64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive values."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, dtype=_U64)
    for k in range(width):
        out *= _U64(_BASE)
        out += hashes[k : k + n]
    return mix(out)
