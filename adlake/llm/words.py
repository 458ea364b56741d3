"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than space and the ASCII control blanks
(0x09 to 0x0D), taken unchanged. All functions work on whole Arrow batches in
pieces of bounded size, so a very long text costs memory in proportion to its
words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Kinds of byte by which text is cut into words: 0 separates, and a change of kind cuts too.
WORD_KINDS = (~_BLANK).astype(np.uint8)
# Letters, digits and non-ASCII text apart from ASCII punctuation.
TOKEN_KINDS = WORD_KINDS * np.array([1 if chr(b).isalnum() or b >= 0x80 else 2 for b in range(256)], dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[bool, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base (or of its inverse) modulo 2^64."""
    have = _powers.get(inverse)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE_INVERSE if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * CHUNK_BYTES:
            _powers[inverse] = have
    return have[:n]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive bytes or 64-bit values (empty if there are fewer)."""
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(n - width + 1, dtype=np.uint64)
    for lo in range(0, len(out), CHUNK_BYTES):
        part = token_values(values[lo : lo + CHUNK_BYTES + width - 1])
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * powers(len(part)), out=sums[1:])
        k = len(part) - width + 1
        out[lo : lo + k] = mix((sums[width:] - sums[:k]) * powers(k, inverse=True))
    return out


def token_values(tokens: np.ndarray) -> np.ndarray:
    """The 64-bit values of tokens: bytes have a fixed random one each, words are their hashes already."""
    return _BYTE_VALUES[tokens] if tokens.dtype == np.uint8 else tokens


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _chunks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut points just before blanks, so that no word is cut."""
    lo = 0
    while lo < len(data):
        hi = lo + CHUNK_BYTES
        while hi < len(data):
            blank = np.flatnonzero(_BLANK[data[hi : hi + CHUNK_BYTES]])
            if len(blank):
                hi += int(blank[0])
                break
            hi += CHUNK_BYTES
        hi = min(hi, len(data))
        yield lo, hi
        lo = hi


def words(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORD_KINDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words, and each row's offsets in these arrays."""
    starts, ends, hashes = [], [], []
    cuts = np.unique(offsets)
    for lo, hi in _chunks(data):
        part = data[lo:hi]
        kind = kinds[part]
        solid = kind > 0
        inner = cuts[np.searchsorted(cuts, lo, "right") : np.searchsorted(cuts, hi, "left")] - lo
        begins = solid.copy()
        begins[1:] &= kind[1:] != kind[:-1]
        stops = solid.copy()
        stops[:-1] &= kind[1:] != kind[:-1]
        begins[inner] = solid[inner]
        stops[inner - 1] = solid[inner - 1]
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers(len(part)), out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * powers(len(part), inverse=True)[s]))
        starts.append(s + lo)
        ends.append(e + lo)
    if not starts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts = np.concatenate(starts)
    return starts, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `width` words, and each row's offsets in them.

    A row with fewer words than `width` has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(rows)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    full = window_hashes(hashes, width)
    out = np.zeros(offsets[-1], dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), number)
    at = np.arange(len(out)) - offsets[owner] + rows[owner]
    long = counts[owner] >= width
    out[long] = full[at[long]]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        out[offsets[i]] = window_hashes(hashes[rows[i] : rows[i + 1]], int(counts[i]))[0] + np.uint64(counts[i])
    return out, offsets
