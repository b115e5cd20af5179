"""Words of a text: runs of digits, ASCII letters and non-ASCII characters.

A-Z count as a-z; every other ASCII character separates words. Words are handled
as UTF-8 bytes, which keeps splitting and hashing inside C loops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same words as a regular expression over text whose A-Z are lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

#: Each byte of a text: itself if it belongs to a word, lower-cased, else a space.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

#: Bytes hashed at once; longer texts are cut at a space between words.
HASH_BLOCK = 1 << 16

_M64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return text.translate(FOLD).split() if text else []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a standard integer hash)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base & _M64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS.extend((powers(_BASE, HASH_BLOCK + 1), powers(pow(_BASE, -1, 1 << 64), HASH_BLOCK + 1)))
    return _POWERS[0], _POWERS[1]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, .. len(values) values, modulo 2 ** 64."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order.

    Equal words have equal hashes in every process. Each word's hash is the
    difference of two prefix sums of a polynomial hash, so no Python code runs
    per word.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    folded = text.translate(FOLD)
    out = []
    at = 0
    while at < len(folded):
        end = min(at + HASH_BLOCK, len(folded))
        if end < len(folded):
            space = folded.rfind(b" ", at, end)
            if space < 0:  # one word longer than a block: hash it by itself
                stop = folded.find(b" ", end)
                stop = len(folded) if stop < 0 else stop
                start = at
                h = 0
                for i in range(start, stop, HASH_BLOCK):
                    h = (h * _BASE + int(_block_hashes(folded[i : min(i + HASH_BLOCK, stop)])[0])) & _M64
                out.append(np.array([h], dtype=np.uint64))
                at = stop
                continue
            end = space
        out.append(_block_hashes(folded[at:end]))
        at = end + 1
    return np.concatenate(out)


def _block_hashes(folded: bytes) -> np.ndarray:
    power, inverse = _tables()
    a = np.frombuffer(folded, dtype=np.uint8)
    inside = np.zeros(len(a) + 2, dtype=np.int8)
    inside[1:-1] = a != 0x20
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_sums(a * power[: len(a)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def byte_rows(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, row by row."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut record batches into short ones, so that only a few texts are unpacked at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
