"""Words of text columns as numpy arrays, for use inside Spark tasks.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Texts stay UTF-8 bytes in Arrow buffers; nothing is
decoded row by row. Words and sequences of words are named by 64-bit hashes that depend
on their content alone, so every task gives equal words equal names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of several texts: byte ranges in `data`; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about `size` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            end = int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right"))
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts in them (one more entry for the end)."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize) if len(texts) else np.zeros(1, kind)
    body = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(body, np.uint8)[at[0] : at[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    return data, at.astype(np.int64) - int(at[0])


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; `lower` maps A-Z to a-z first. Null texts have no words."""
    data, at = text_bytes(texts)
    if lower:
        data = lower_bytes(data)
    inside = _IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = at[1:] > at[:-1]
    heads, tails = at[:-1][full], at[1:][full] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range, from one running polynomial sum."""
    n = len(values)
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[0][:n], dtype=np.uint64, out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit name for each word."""
    return range_hashes(_BYTE_CODES[words.data], words.starts, words.ends)


def character_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each character of each run of words, and where each run starts (one more entry for the end).

    A run is words starts to ends of one text, with a single blank between words. No character
    has the name of a word.
    """
    counts = ends - starts
    word = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    # A word brings the separator before it, except at the start of a run.
    size = words.ends[word] - words.starts[word] + (word != np.repeat(starts, counts))
    until = np.cumsum(size)
    data = words.data[np.arange(size.sum()) + np.repeat(words.ends[word] - until, size)]
    data = np.where(_IN_WORD[data], data, ord(" "))
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    names = range_hashes(_BYTE_CODES[data], heads, np.append(heads[1:], len(data))[: len(heads)])
    return mixed(~names), np.searchsorted(heads, np.append(0, until)[np.append(0, np.cumsum(counts))])


def shingles(names: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words of each text, and where each text's runs start.

    A text with fewer words has one run, the whole text; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    return range_hashes(names, starts, np.minimum(starts + size, np.repeat(first[1:], runs))), at


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)
