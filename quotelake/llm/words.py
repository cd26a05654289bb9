"""Words of Arrow string columns as 64-bit hashes, computed on whole batches with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z.  Everything works on the UTF-8 bytes that Arrow already holds, so no
Python string is made per word, and memory stays near ``PIECE`` times a small
factor however long a text is.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint64)
    for byte in range(256):
        if byte >= 0x80 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 0x80 else byte
    return table


WORD_BYTES = _word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _ODD), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 places where texts start; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][: len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the n + 1 places where each text's words start."""
    data, starts = text_bytes(column)
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and WORD_BYTES[data[end - 1]] and WORD_BYTES[data[end]]:
            tail = WORD_BYTES[data[end: end + PIECE]] == 0
            end += int(tail.argmax()) if tail.any() else len(tail)
        value = WORD_BYTES[data[at:end]]
        inside = np.zeros(len(value) + 2, dtype=bool)
        inside[1:-1] = value != 0
        breaks = starts[np.searchsorted(starts, at): np.searchsorted(starts, end)] - at
        new_text = np.zeros(len(value) + 2, dtype=bool)
        new_text[breaks + 1] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[1:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[2:])) + 1
        size = 1 << max(19, int(len(value)).bit_length())
        up, down = _powers(size)
        total = np.zeros(len(value) + 1, dtype=np.uint64)
        np.cumsum(value * up[: len(value)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the n + 1 places where each text's runs start.

    A text of fewer words has one run, all of its words; one without words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    places = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(places[-1]) + np.repeat(starts[:-1] - places[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(places[-1], dtype=np.uint64)
    for k in range(width):
        total = total * _ODD + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(total), places
