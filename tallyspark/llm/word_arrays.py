"""Words of many texts at once, cut out of the bytes of an Arrow array.

Separators are ASCII characters, so bytes can be told apart without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 8_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(characters: str) -> np.ndarray:
    """A table that tells for each byte whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def slices(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of texts with at most `most` bytes together; a longer text is a run of its own."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(ends, ends[start] + most, "right")) - 1, start + 1)
        yield start, min(end, len(texts))
        start = end


@dataclass
class Words:
    """Words in order, with ASCII letters in lower case: the text each is in, and the stretch of it."""

    words: pa.StringArray
    text: np.ndarray
    stretch: np.ndarray


def cut_words(texts: pa.StringArray, between: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """All longest runs of bytes that are not `between` words; those in `breaks` also end a stretch.

    Stretches count up over all texts, and no stretch reaches into the next text. Null texts have no words.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    inside = ~between[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opening = ends[:-1][ends[:-1] < ends[1:]]
    first[opening] = inside[opening]
    begin = np.flatnonzero(first)
    kept = _LOWER[raw[inside]]
    # Where each word begins among the kept bytes.
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[begin] - 1, len(kept)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(kept))
    text = np.searchsorted(ends, begin, "right") - 1
    stretch = text if breaks is None else text + np.cumsum(breaks[raw], dtype=np.int64)[begin]
    return Words(words, text, stretch)


# Odd factors of the bytes of a word, by place; they start over in very long words.
_PLACES = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word of `cut_words`; equal words have equal hashes in every task."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1]
    if not len(words):
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[:ends[-1]]
    place = np.arange(len(data)) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.add.reduceat((data + np.uint64(1)) * _PLACES[place % len(_PLACES)], ends[:-1], dtype=np.uint64)
    return (sums ^ (sums >> np.uint64(29))) * _FOLD


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the run of `length` words that begins at each word, as far as there are enough."""
    runs = words[:max(len(words) - length + 1, 0)]
    for i in range(1, length):
        runs = (runs ^ (runs >> np.uint64(31))) * _FOLD + words[i:i + len(runs)]
    return runs
