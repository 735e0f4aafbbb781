"""Harmonic packing of tokenized documents into sequences of fixed capacity.

A piece longer than capacity/(k + 1) and at most capacity/k belongs to class k, and a
sequence of class k takes k pieces. Since documents may be cut, a document's rest is cut
so that every piece nearly fills its class's share, which leaves little padding. Each
worker fills the sequences of its classes on its own. Only the few pieces of sequences that
it could not complete are gathered, from a fixed number of workers at a time, and fitted
together largest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.word_tokens import tokenizer_path, word_ids
from tremorlake.llm.words import split_words, text_chunks
from tremorlake.session import cut_lineage, ship_package

END_ID = 1
WORKERS_PER_POOL = 16
CHUNK_BYTES = 1 << 18
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cut_lengths(length: int, capacity: int, slack: int) -> list[tuple[int, int]]:
    """Cut a rest shorter than the capacity into (length, class) pieces.

    A piece is kept whole if it is at most `slack` tokens short of its class's share of a
    sequence. Otherwise the share of the next class is cut off and the remainder follows.
    """
    pieces = []
    while length:
        k = capacity // length
        if capacity // k - length > slack:
            k += 1
        pieces.append((min(length, capacity // k), k))
        length -= pieces[-1][0]
    return pieces


def fit_together(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and offset of each piece: longest first, each into the fullest sequence with room."""
    free: dict[int, list[int]] = defaultdict(list)
    rooms, count, places = 0, 0, [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fitting = rooms >> lengths[k]
        if fitting:
            room = lengths[k] + (fitting & -fitting).bit_length() - 1
            number = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        places[k] = (number, capacity - room)
        left = room - lengths[k]
        if left:
            free[left].append(number)
            rooms |= 1 << left
    return places


def pack_documents(docs: DataFrame, capacity: int = 2048, slack: int = 16, tokenizer: str | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most `capacity` tokens.

    A document's tokens are the ids of its text followed by END_ID. Returns one row per piece:
    doc_id, start and length (the piece's place in its document), ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset (its place in
    the sequence, without gaps from 0). A null or empty text is the end id alone. Rows that
    repeat a doc_id are packed as documents of their own. Other columns are not read; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = tokenizer or tokenizer_path()
    names = [c.split()[0] for c in PIECES.split(", ")]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, task, sequences = word_ids(path), TaskContext.get().partitionId() << 32, 0
        cuts = [cut_lengths(n, capacity, slack) for n in range(capacity)]
        waiting: dict[int, list[tuple]] = defaultdict(list)
        for rows in text_chunks(batches, size=CHUNK_BYTES):
            done: list[tuple] = []
            ids, at = store.encode(split_words(rows["text"]))
            for k, doc in enumerate(rows["doc_id"].to_pylist()):
                own = np.append(ids[at[k] : at[k + 1]], np.uint32(END_ID)).astype("<u4")
                start = 0
                for length, kind in [(capacity, 1)] * (len(own) // capacity) + cuts[len(own) % capacity]:
                    waiting[kind].append((doc, start, length, zlib.crc32(own[start : start + length]), len(own)))
                    start += length
                    if len(waiting[kind]) == kind:
                        offset = 0
                        for piece in waiting.pop(kind):
                            done.append((*piece, task + sequences, offset))
                            offset += piece[2]
                        sequences += 1
            yield batch_of(done)
        yield batch_of([(*piece, None, task) for pieces in waiting.values() for piece in pieces])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names)

    def pool(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["offset", "doc_id", "start"])
        numbers, offsets = zip(*fit_together(left["length"].tolist(), capacity))
        # Numbers of pooled sequences lie above those of any worker.
        first = (1 << 62) + (int(left["offset"].iloc[0]) // (WORKERS_PER_POOL << 32) << 32)
        return left.assign(sequence_id=first + np.array(numbers), offset=offsets)

    pieces = cut_lineage(docs.select("doc_id", "text").mapInArrow(fill, PIECES))
    open_pieces = pieces.where("sequence_id is null")
    pooled = open_pieces.groupBy(F.shiftright("offset", 32 + WORKERS_PER_POOL.bit_length() - 1)).applyInPandas(pool, PIECES)
    return pieces.where("sequence_id is not null").unionByName(pooled)
