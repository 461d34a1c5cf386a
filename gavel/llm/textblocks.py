"""Text columns as flat NumPy arrays, for operators that score every character or word.

Arrow hands a task up to thousands of texts at once.  ``row_blocks`` cuts such
a batch into runs of rows of about ``limit`` bytes, so the arrays an operator
derives from a block stay small however long the batch is; a single longer
text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# A 64-bit odd multiplier and its inverse modulo 2**64: prefix sums of
# value * BASE**i give the hash of any stretch after one multiplication.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def utf8_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first, past the last) rows of consecutive blocks of at most ``limit``, or one row."""
    rows, at = len(offsets) - 1, 0
    while at < rows:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), rows)
        yield at, to
        at = to


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, list[str]]]:
    """Like ``row_blocks``, with the block's texts; null counts as empty."""
    _, offsets = utf8_parts(column)
    for a, b in row_blocks(offsets, limit):
        yield a, b, [t or "" for t in column.slice(a, b - a).to_pylist()]


def lowering_table(spaces: bytes, letters: bytes | None = None) -> bytes:
    """For ``bytes.translate``: A-Z in lower case and every byte of ``spaces`` as a space.

    With ``letters``, every ASCII byte outside them is a space as well.
    """
    table = bytearray(range(256)).lower()
    for b in range(128):
        if b in spaces or (letters is not None and b not in letters):
            table[b] = 0x20
    return bytes(table)


def cut_at_spaces(text: bytes, limit: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Consecutive parts of about ``limit`` bytes; a word is never cut, however long it is."""
    at = 0
    while at < len(text):
        to = text.find(b" ", at + limit)
        to = to if to >= 0 else len(text)
        yield text[at:to]
        at = to


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in a row, and where each text starts and the last one ends."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    raw = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, np.uint32), offsets


CODE_BITS = 12


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every code point: 0 unless it is a letter, else its lower case folded to 12 bits."""
    top = (1 << CODE_BITS) - 1
    return np.fromiter(((ord(c.lower()[0]) % top + 1) if (c := chr(i)).isalpha() else 0
                        for i in range(0x110000)), np.uint16, 0x110000)


def letter_grams(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter: the packed codes of itself and up to ``size`` - 1 letters before it.

    Anything but a letter separates words, and no gram reaches beyond its word,
    so a word's first letters carry the fact that they are the first.  Returns
    the grams, each letter's place in its word, and for every text the number
    of letters before it.
    """
    points, offsets = code_points(texts)
    codes = letter_codes()[points].astype(np.uint64)
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(codes)]
    first[at] = inside[at]
    index = np.arange(len(codes), dtype=np.int32)
    place = index - np.maximum.accumulate(np.where(first, index, 0)) if len(codes) else index
    grams = codes.copy()
    for back in range(1, size):
        grams[back:] |= codes[:-back] << np.uint64(CODE_BITS * back)
    masks = np.array([(1 << CODE_BITS * (k + 1)) - 1 for k in range(size)], np.uint64)
    grams &= masks[np.minimum(place, size - 1)]
    before = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(inside, out=before[1:])
    return grams[inside], place[inside], before[offsets]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a finaliser of xor-shifts and multiplications)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 4096), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair, whatever the lengths."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of flat UTF-8 rows.

    Returns each word's first byte, the byte past its last, and for every row
    the number of words before it.
    """
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    first[at] = inside[at]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return stretch_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(hashes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive word hashes that start at each of ``at``."""
    return stretch_hashes(hashes, at, at + width)
