"""Removal of word sequences that occur earlier in the corpus, found by recompression.

Recompression shortens a text in rounds: runs of one word are named, then neighbouring
symbols are joined in pairs that their names select. Names are hashes of what they stand
for, so every task names the same content alike and equal passages get equal symbols, except
near their ends. From a window of words alone one can tell which symbols inside it come out
the same wherever the window occurs. The first such symbol of the highest round, together
with the words that follow it, is the window's anchor. A window whose anchor occurs once in
the corpus is not repeated; the windows of shared anchors are then compared whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.words import Words, mixed, range_hashes, signed, split_words, text_chunks, word_hashes
from tremorlake.session import ship_package

WINDOW = 20
ANCHOR_WORDS = 8
ROUNDS = 6


def window_starts(first: np.ndarray, window: int) -> np.ndarray:
    """The first word of every window; none reaches over the end of its text."""
    counts = np.maximum(np.diff(first) - window + 1, 0)
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(first[:-1] - (total - counts), counts)


def window_anchors(names: np.ndarray, first: np.ndarray, starts: np.ndarray, window: int, span: int = ANCHOR_WORDS) -> np.ndarray:
    """The anchor's first word for each window; at least `span` words of the window follow from there.

    Equal windows have their anchors at equal places. `low` and `high` bound the symbols that
    are the same in every occurrence of a window: a symbol at an end leaves this range as soon
    as some neighbour outside could join it.
    """
    anchors = starts.copy()
    if not len(starts):
        return anchors
    heads = np.zeros(len(names), bool)
    heads[first[:-1][first[:-1] < first[1:]]] = True

    # Name runs of one word. The run at either end may go on outside the window.
    opens = heads.copy()
    opens[0] = True
    opens[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(opens)
    run = np.cumsum(opens) - 1
    lengths = np.diff(np.append(at, len(names))).astype(np.uint64)
    names, heads = mixed(names[at] * lengths + lengths), heads[at]
    low, high = run[starts] + 1, run[starts + window - 1]
    live = np.arange(len(starts))
    for step in range(ROUNDS + 1):
        inside = (low < high) & (at[np.minimum(low, len(at) - 1)] - starts[live] <= window - span)
        live, low, high = live[inside], low[inside], high[inside]
        anchors[live] = at[low]
        if step == ROUNDS or not len(live):
            return anchors
        # Join a symbol of the left kind with a following one of the right kind.
        right = (mixed(names + np.uint64(step)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(names), bool)
        joined[1:] = ~right[:-1] & right[1:] & ~heads[1:]
        low, high = low + right[low], high - ~right[high - 1]
        sound = low < high
        live, low, high = live[sound], low[sound], high[sound]
        kept = np.flatnonzero(~joined)
        place = np.cumsum(~joined) - 1
        low, high = place[low], place[high - 1] + 1
        second = np.append(joined[1:], False)[kept]
        following = names[np.minimum(kept + 1, len(names) - 1)]
        names = np.where(second, mixed(names[kept] * np.uint64(3) + following), names[kept])
        at, heads = at[kept], heads[kept]


def _split(rows: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    words = split_words(rows["text"])
    return words, word_hashes(words)


def _owner(words: Words, at: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.searchsorted(words.first, at, "right") - 1


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _values(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Remove each word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one. Windows are
    judged on the texts as given, not on what is left of them. Returns one row per document:
    doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by single blanks) and,
    with `keep_text`, those words as text. Null, empty and blank texts have no words; texts
    shorter than a window lose none. doc_id must be unique; a row without one loses nothing. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    span = min(ANCHOR_WORDS, window)
    names_text = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text"), F.length("text")]
    copies = docs.select("doc_id", F.struct(*names_text).alias("name"))
    first_copies = copies.groupBy("name").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first_copy"))
    # All later joins are on doc_id as well, so this is the only time that texts are shuffled.
    texts = docs.select("doc_id", "text").join(first_copies.hint("merge"), "doc_id", "left")

    def compared(rows: pa.RecordBatch, words: Words) -> np.ndarray:
        """Windows of the first copy of each text; later copies repeat it whole."""
        starts = window_starts(words.first, window)
        return starts[rows["first_copy"].is_valid().to_numpy(zero_copy_only=False)[_owner(words, starts)]]

    def candidates(rows: pa.RecordBatch, words: Words, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows whose anchor occurs more than once, and their names."""
        starts = compared(rows, words)
        single = np.zeros(len(names), bool)
        single[_values(rows["single"]) + np.repeat(words.first[:-1], _lengths(rows["single"]))] = True
        starts = starts[~single[window_anchors(names, words.first, starts, window, span)]]
        return starts, range_hashes(names, starts, starts + window)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            words, names = _split(rows)
            at = np.unique(window_anchors(names, words.first, compared(rows, words), window, span))
            owner = _owner(words, at)
            columns = [signed(range_hashes(names, at, at + span)), rows["doc_id"].take(pa.array(owner)), (at - words.first[owner]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "doc_id", "at"])

    def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            words, names = _split(rows)
            starts, keys = candidates(rows, words, names)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), rows["doc_id"].take(pa.array(_owner(words, starts)))], ["key", "doc_id"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            words, names = _split(rows)
            starts, keys = candidates(rows, words, names)
            # A window stays if its document is the first that has it, and has it here first.
            own = mixed(keys) + _owner(words, starts).astype(np.uint64)
            first_here = np.zeros(len(starts), bool)
            first_here[np.unique(own, return_index=True)[1]] = True
            originals = mixed(_values(rows["original"]).view(np.uint64)) + np.repeat(np.arange(len(rows), dtype=np.uint64), _lengths(rows["original"]))
            starts = starts[~(first_here & np.isin(own, originals))]
            every = window_starts(words.first, window)
            later_copy = rows["first_copy"].is_null().to_numpy(zero_copy_only=False) & rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.concatenate([starts, every[later_copy[_owner(words, every)]]])
            edges = np.bincount(starts, minlength=len(names) + 1) - np.bincount(starts + window, minlength=len(names) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            kept = []
            for k, text in enumerate(rows["text"].to_pylist()):
                left = (text or "").encode().split()
                if removed[k + 1] > removed[k]:
                    left = [w for w, lost in zip(left, gone[words.first[k] : words.first[k + 1]].tolist()) if not lost]
                kept.append(b" ".join(left))
            columns = [rows["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(removed)), pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([t.decode() for t in kept], pa.string())] * keep_text, ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * keep_text)

    def by_document(found: DataFrame, column: str, name: str) -> DataFrame:
        return found.groupBy("doc_id").agg(F.collect_list(column).alias(name)).hint("merge")

    found = texts.mapInArrow(anchors, "key long, doc_id long, at int")
    single = found.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at")).where("n = 1")
    texts = texts.join(by_document(single, "at", "single"), "doc_id", "left")
    original = texts.mapInArrow(shared_windows, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    texts = texts.join(by_document(original, "key", "original"), "doc_id", "left")
    return texts.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text)
