"""Removal of repeated lines, also when one word or character differs, by deletion neighbourhoods.

A long line is a sequence of words, a short one a sequence of characters. Its variants are the
line itself and the line without each one of these units. Variants are joined by their hashes.
If a line equals another's variant, that one has a unit more; if two variants are equal and lack
the unit at the same place, the lines differ in that unit. Any other equality means two edits
and is rejected. The earliest line of all these stays.

Most lines have no near copy, and two lines one edit apart always share their first or their
last half. So only lines with a half that occurs elsewhere get variants at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.words import character_hashes, range_hashes, signed, split_words, text_bytes, text_chunks, word_hashes
from tremorlake.session import cut_lineage, ship_package

#: One edit counts as a near copy only among at least this many units, be they words or characters.
UNITS_PER_EDIT = 8
HALVES = ("half0", "half1", "half2", "half3")


def split_lines(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """All lines with words, without repeats in one text: their units, text, number and name.

    Lines of UNITS_PER_EDIT words are listed twice, by words and by characters, as their
    near copies may be longer or shorter.
    """
    words = split_words(rows["text"])
    names = word_hashes(words)
    feeds = np.flatnonzero(words.data == ord("\n"))
    text = np.repeat(np.arange(len(rows)), np.diff(words.first))
    number = np.searchsorted(feeds, words.starts) - np.searchsorted(feeds, text_bytes(rows["text"])[1])[text]
    opens = np.ones(len(names), bool)
    opens[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(names))[: len(start)]
    long, short = np.flatnonzero(end - start >= UNITS_PER_EDIT), np.flatnonzero(end - start <= UNITS_PER_EDIT)
    characters, at = character_hashes(words, start[short], end[short])
    at += len(names)
    names, opening = np.concatenate([names, characters]), start[np.concatenate([long, short])]
    start, end = np.concatenate([start[long], at[:-1]]), np.concatenate([end[long], at[1:]])
    lines = {"start": start, "end": end, "text": text[opening], "number": number[opening], "name": range_hashes(names, start, end)}
    first = np.sort(np.unique(lines["name"] + lines["text"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1])
    return {k: v[first] for k, v in lines.items()} | {"names": names}


def listed(lines: dict[str, np.ndarray], lists: pa.Array) -> np.ndarray:
    """Whether each line's name is in its text's list."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    mark = lambda name, text: name ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    known = mark(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(len(lists)), counts))
    return np.isin(mark(lines["name"], lines["text"]), known)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that an earlier line equals, or equals but for one word or character.

    Earlier means in a document with a smaller doc_id, or before in the same one. Between lines
    that both have UNITS_PER_EDIT words or more, one word may be replaced, missing or added.
    If either has fewer, as most lines in scripts without blanks do, one character may, provided
    that the longer line has UNITS_PER_EDIT characters; shorter ones must be equal. Blanks
    around words make no difference, and lines without words always stay. Returns one row per
    document: doc_id, n_lines, n_removed and text, the lines that stay. A null text stays null
    and has no lines. doc_id must be unique; a document without one loses nothing. Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            lines = split_lines(rows)
            start, end, keys = lines["start"], lines["end"], []
            for longer in (0, 1):
                half = (end - start + longer - 1) // 2
                for side, (a, b) in enumerate(((start, start + half), (end - half, end))):
                    # The longer line's length is part of the key: only lines one edit apart share it.
                    tag = ((end - start + longer) * 2 + side).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
                    keys.append(pa.array(signed(range_hashes(lines["names"], a, b) ^ tag)))
            yield pa.RecordBatch.from_arrays([pa.array(signed(lines["name"])), rows["doc_id"].take(pa.array(lines["text"])), *keys], ["name", "doc_id", *HALVES])

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            lines = split_lines(rows)
            chosen = np.flatnonzero(listed(lines, rows["paired"]))
            keys, places, owner = [], [], []
            for k in chosen.tolist():
                own = lines["names"][lines["start"][k] : lines["end"][k]]
                n = len(own)
                # Without unit i: what comes before it and what comes after it, each by its place.
                steps = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
                before = np.concatenate([[np.uint64(0)], np.cumsum(own * steps, dtype=np.uint64)])
                shifted = np.concatenate([[np.uint64(0)], np.cumsum(own[1:] * steps[:-1], dtype=np.uint64)])
                made = np.concatenate([before[-1:], before[:-1] + shifted[-1] - shifted])[: n + 1 if n >= UNITS_PER_EDIT else 1]
                keys.append(made)
                places.append(np.arange(len(made)) - 1)
                owner.append(np.full(len(made), k))
            keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            owner = np.concatenate(owner) if owner else np.zeros(0, np.int64)
            places = np.concatenate(places) if places else owner
            columns = [pa.array(signed(keys)), pa.array(places.astype(np.int32)), rows["doc_id"].take(pa.array(lines["text"][owner])), pa.array(lines["number"][owner].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "place", "doc_id", "number"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            lines = split_lines(rows)
            stays = listed(lines, rows["original"])
            kept = set(zip(lines["text"][stays].tolist(), lines["number"][stays].tolist()))
            kept -= {(k, n) for k, numbers in enumerate(rows["edited"].to_pylist()) for n in numbers or ()}
            out, counts, removed = [], [], []
            for k, (doc_id, text) in enumerate(zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist())):
                parts = text.split("\n") if text else []
                left = [p for i, p in enumerate(parts) if doc_id is None or (k, i) in kept or not p.encode().split()]
                out.append("\n".join(left) if text else text)
                counts.append(len(parts))
                removed.append(len(parts) - len(left))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(out, pa.string())], ["doc_id", "n_lines", "n_removed", "text"])

    by_document = lambda found, *lists: found.groupBy("doc_id").agg(*lists).hint("merge")
    lines = texts.mapInArrow(halves, "name long, doc_id long, " + ", ".join(f"{h} long" for h in HALVES))
    lines = cut_lineage(lines.groupBy("name").agg(F.min("doc_id").alias("doc_id"), *[F.min(h).alias(h) for h in HALVES]))
    shared = lines.select("name", F.explode(F.array(*HALVES)).alias("half"))
    # Halves that occur once go back to their lines; a line all of whose halves do so has no near copy.
    alone = shared.groupBy("half").agg(F.count("*").alias("n"), F.min("name").alias("name")).where("n = 1").groupBy("name").agg(F.count("*").alias("n")).where(f"n = {len(HALVES)}")
    lines = lines.join(alone.select("name", "n"), "name", "left")
    paired = F.when(F.col("n").isNull(), F.col("name"))
    texts = texts.join(by_document(lines, F.collect_list("name").alias("original"), F.collect_list(paired).alias("paired")), "doc_id", "left")

    # Not checkpointed: variants are found twice, but in one plan that shuffles the texts only once.
    found = texts.mapInArrow(variants, "key long, place int, doc_id long, number int")
    # A variant that very many lines share is reduced to its earliest line per place before it is looked at as a whole.
    line, alike, whole = F.struct("doc_id", "number"), Window.partitionBy("key"), F.col("place") < 0
    places = found.groupBy("key", "place").agg(F.min(line).alias("same"))
    earliest = {"whole": F.min(F.when(whole, F.col("same"))).over(alike), "shorter": F.min(F.when(~whole, F.col("same"))).over(alike)}
    first = places.withColumns(earliest).select("key", "place", F.when(whole, F.col("shorter")).otherwise(F.least("whole", "same")).alias("first"))
    edited = found.join(first, ["key", "place"]).where(F.col("first") < line).select("doc_id", "number")
    texts = texts.join(by_document(edited, F.collect_set("number").alias("edited")), "doc_id", "left")
    return texts.mapInArrow(remove, "doc_id long, n_lines long, n_removed long, text string")
