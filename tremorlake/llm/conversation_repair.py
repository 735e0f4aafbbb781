"""Cheapest repair of damaged conversations, with block tables in the manner of the Four Russians.

A repaired conversation may begin with a system turn and then consists of pairs of a user and an
assistant turn. Every given turn is one of a few symbols, its role and its fault. For each place
in a conversation, a vector holds the least cost of repairing what follows, by the kind of turn
that came before. Less their minimum, only a few such vectors can occur. So tables can be
computed once that say, for every block of BLOCK symbols, which vector before it belongs to
which vector behind it. Conversations are walked through backward by these tables, a block at a
time. Then each block is expanded backward, which gives the vectors within it, and the edits are
read off forward: of the cheapest ones always the first by name.

Turns are sorted by conversation and place into partitions of any number, so a conversation may
reach over several. The tables then also tell how a part of it maps every vector and state, and
the parts are chained. There are at most two such parts in a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.session import cut_lineage, ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLOCK = 4
WHITE = " \t\n\x0b\x0c\r"

# States are named by the turn before: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
INITIALS = "sua"
# Symbols: 0 fills up a block, the next two must be deleted, the others are a role's initial and whether the text is cut off.
FILL, BLANK, DUPLICATE, FIRST_KEPT = range(4)
SYMBOLS = FIRST_KEPT + 2 * (len(INITIALS) + 1)
EDITS = "array<struct<edit:string,role:string>>"


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs by state once empty turns may be put in."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT_ROLE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def edits_of(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: the edit's initial, its cost and the state after it."""
    if symbol in (BLANK, DUPLICATE):
        return [("D", DELETE, state)]
    role, cut = divmod(symbol - FIRST_KEPT, 2)
    edits = [("D", DELETE, state), ("R", REROLE + TRUNCATED * cut, NEXT_ROLE[state])]
    if role + 1 == NEXT_ROLE[state] or (role + 1 == SYSTEM and state == START):
        edits.append(("K", KEEP + TRUNCATED * cut, role + 1))
    return edits


class BlockTables:
    """All vectors that occur, and what turns and blocks of turns do with them."""

    def __init__(self):
        end = with_inserts([0, 99, 99, 0])
        self.vectors, before = [end], []
        for vector in self.vectors:
            row = []
            for symbol in range(SYMBOLS):
                costs = vector if symbol == FILL else with_inserts([min(c + vector[s] for _, c, s in edits_of(symbol, state)) for state in range(4)])
                found = tuple(c - min(costs) for c in costs)
                if found not in self.vectors:
                    self.vectors.append(found)
                row.append(self.vectors.index(found))
            before.append(row)
        self.turn = np.array(before).T
        self.edits = [[[self.trace(symbol, vector, state) for state in range(4)] for vector in self.vectors] for symbol in range(SYMBOLS)]
        leave = np.array([[[state for _, state in by_state] for by_state in by_vector] for by_vector in self.edits])
        block, exits = self.turn, leave
        for _ in range(BLOCK - 1):
            exits = np.take_along_axis(exits[None], leave[:, block], axis=-1).reshape(-1, *leave.shape[1:])
            block = self.turn[:, block].reshape(-1, len(self.vectors))
        self.block, self.exits = block, exits

    def trace(self, symbol: int, after: tuple[int, ...], state: int) -> tuple[list[tuple[str, str | None]], int]:
        """The first by name of the cheapest edits that take a turn in, with the roles they give, and the state after them."""
        if symbol == FILL:
            return [], state
        costs = with_inserts([min(c + after[s] for _, c, s in edits_of(symbol, at)) for at in range(4)])
        made: list[tuple[str, str | None]] = []
        while True:
            put_in = [("I", INSERT + costs[NEXT_ROLE[state]], NEXT_ROLE[state])]
            options = put_in + [(e, c + after[s], s) for e, c, s in edits_of(symbol, state)]
            edit, _, state = min(o for o in options if o[1] == costs[state])
            made.append((edit, ROLES[state] if edit in "IR" else None))
            if edit != "I":
                return made, state

    def repair(self, symbols: np.ndarray, end: int, state: int) -> list[tuple[list, int]]:
        """The edits of each turn, and the state after it, given the vector behind the last one."""
        blocks, behind = blocks_of(symbols), []
        for code in reversed(blocks.tolist()):
            behind.append(end)
            end = self.block[code, end]
        made = []
        for k, vector in enumerate(reversed(behind)):
            inside = symbols[k * BLOCK : (k + 1) * BLOCK].tolist()
            vectors = [vector]
            for symbol in reversed(inside[1:]):
                vectors.append(self.turn[symbol, vectors[-1]])
            for symbol, after in zip(inside, reversed(vectors)):
                made.append(self.edits[symbol][after][state])
                state = made[-1][1]
        return made

    def span(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector behind these turns, the vector before them, and the state after them by the one before."""
        vectors = np.arange(len(self.vectors))
        states = np.tile(np.arange(4), (len(vectors), 1))
        for code in reversed(blocks_of(symbols).tolist()):
            states = np.take_along_axis(states, self.exits[code][vectors], axis=1)
            vectors = self.block[code, vectors]
        return vectors, states


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def blocks_of(symbols: np.ndarray) -> np.ndarray:
    """Numbers of the blocks that a run of symbols consists of; the last one is filled up."""
    room = np.zeros(-(-len(symbols) // BLOCK) * BLOCK, np.int64)
    room[: len(symbols)] = symbols
    return room.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The conversations of a sorted partition: its number, theirs, and their places and symbols."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    part, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, (conversation, place, symbol) = batch["part"][0].as_py(), (batch[c].to_numpy() for c in ("conversation", "place", "symbol"))
        starts = (np.flatnonzero(conversation[1:] != conversation[:-1]) + 1).tolist()
        for a, b in zip([0, *starts], [*starts, batch.num_rows]):
            if held and conversation[a] != last:
                yield part, last, *map(np.concatenate, zip(*held))
                held = []
            last = int(conversation[a])
            held.append((place[a:b], symbol[a:b]))
    if held:
        yield part, last, *map(np.concatenate, zip(*held))


def edits_by_place(coded: DataFrame) -> DataFrame:
    """The edits of each turn, from rows (conversation, place, symbol), as rows (place, symbol, edits).

    An edit has the role of the turn that it makes, unless that is kept or deleted. Turns put in at
    the end of a conversation are among the edits of its last turn.
    """
    parts = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coded = cut_lineage(coded.repartitionByRange(parts, "place").sortWithinPartitions("place").withColumn("part", F.spark_partition_id()))

    def outer_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outer: list[tuple] = []
        for run in runs(batches):
            outer = [*outer[:1], run]
        spans = [(part, place[0], conversation, *(x.astype(np.uint8).tobytes() for x in block_tables().span(symbols))) for part, conversation, place, symbols in outer]
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*spans) if spans else [[]] * 5, kinds)], ["part", "place", "conversation", "vectors", "states"])

    # The first and the last conversation of each partition, a few hundred bytes each.
    spans = coded.mapInArrow(outer_spans, "part int, place long, conversation long, vectors binary, states binary").collect()
    spans.sort(key=lambda span: span.place)
    goes_on = [a.conversation == b.conversation for a, b in zip(spans, spans[1:])] + [False]
    behind, state, known = [0] * len(spans), START, {}
    for k in reversed(range(len(spans))):
        behind[k] = spans[k + 1].vectors[behind[k + 1]] if goes_on[k] else 0
    for k, span in enumerate(spans):
        known[span.part, span.conversation] = (behind[k], state, not goes_on[k])
        state = span.states[4 * behind[k] + state] if goes_on[k] else START

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, symbols, edits = [], [], []
        for part, conversation, place, symbol in runs(batches):
            end, state, last = known.get((part, conversation), (0, START, True))
            made = block_tables().repair(symbol, end, state)
            places.append(place)
            symbols.append(symbol)
            edits += [e for e, _ in made]
            state = made[-1][1]
            while last and state not in (START, ASSISTANT):
                state = NEXT_ROLE[state]
                edits[-1] = [*edits[-1], ("I", ROLES[state])]
            if len(edits) > 10_000:
                yield batch_of(places, symbols, edits)
                places, symbols, edits = [], [], []
        if edits:
            yield batch_of(places, symbols, edits)

    def batch_of(places: list, symbols: list, edits: list) -> pa.RecordBatch:
        kind = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(np.concatenate(symbols)), pa.array(edits, kind)], ["place", "symbol", "edits"])

    return coded.mapInArrow(repair, f"place long, symbol int, edits {EDITS}")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Find each conversation's cheapest edits that leave turns system?, (user, assistant)*, and apply them.

    `turns` has conv_id, turn, role and text. They are taken in order of turn, role and text, nulls
    first. A turn's fault is blank (white space only), duplicate (role and text occurred before) or
    truncated (does not end in a full stop, question or exclamation mark), whichever comes first.
    Edits are K (keep, free), R (give the role user or assistant, 3), D (delete, 4; blank and
    duplicate turns must go) and I (put in an empty turn, 3). A truncated turn that stays costs 3
    more. Of equally cheap repairs, the one whose edits come first in the alphabet is taken. Roles
    are told apart by their initials s, u and a; any other must be changed or deleted.

    Returns one row per given turn: conv_id, turn, role, place (a number that grows along a
    conversation), fault (or null), cost, edits (with the role that each gives) and messages, the
    turns of the repaired conversation that come from this one. A null text is blank; rows without
    conv_id form one conversation; repeated rows are turns of their own; other columns are not read.
    """
    ship_package(turns.sparkSession)
    order = ["conv_id", "turn", "role"]
    rows = turns.select(*order, "text")
    rows = rows.repartitionByRange(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order, F.substring("text", 1, 64))
    rows = cut_lineage(rows.sortWithinPartitions(*order, "text")).withColumn("place", F.monotonically_increasing_id())
    inked = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    initial = F.coalesce(F.instr(F.lit(INITIALS), F.substring("role", 1, 1)), F.lit(0))
    role = F.when(initial > 0, initial - 1).otherwise(len(INITIALS))
    facts = rows.select(
        F.coalesce("conv_id", F.lit(-(1 << 63))).cast("long").alias("conversation"), "place", "role", F.sha2("text", 256).alias("digest"),
        F.when(inked == "", BLANK).otherwise(FIRST_KEPT + 2 * role + (~F.substring(inked, -1, 1).isin(".", "!", "?")).cast("int")).alias("symbol"),
    )
    first = facts.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    symbol = F.when(F.col("first").isNull() & (F.col("symbol") != BLANK), DUPLICATE).otherwise(F.col("symbol")).alias("symbol")
    coded = facts.select("conversation", "place", "symbol").join(first, "place", "left").select("conversation", "place", symbol)
    truncated = (F.col("symbol") >= FIRST_KEPT) & (F.col("symbol") % 2 != FIRST_KEPT % 2)
    fault = F.when(F.col("symbol") == BLANK, "blank").when(F.col("symbol") == DUPLICATE, "duplicate").when(truncated, "truncated")
    price = F.create_map(*[F.lit(x) for pair in (("K", KEEP), ("R", REROLE), ("D", DELETE), ("I", INSERT)) for x in pair])
    stays = F.exists("edits", lambda e: e["edit"].isin("K", "R"))
    cost = F.aggregate("edits", F.when(truncated & stays, TRUNCATED).otherwise(0), lambda total, e: total + price[e["edit"]])
    message = lambda e: F.struct(F.when(e["edit"] == "K", F.col("role")).otherwise(e["role"]).alias("role"), F.when(e["edit"] == "I", "").otherwise(F.col("text")).alias("text"))
    messages = F.transform(F.filter("edits", lambda e: e["edit"] != "D"), message)
    return rows.join(edits_by_place(coded), "place").select(*order, "place", fault.alias("fault"), cost.cast("long").alias("cost"), "edits", messages.alias("messages"))


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of repair_turns' result, made in a single pass over its turns.

    Has conv_id, gaps (turn numbers missing between the least and the greatest), the number of
    blank, duplicate and truncated turns, illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' names in order) and repaired_sha256, the checksum of the lines
    `role:text`. A checksum needs a conversation in order, so one task reads each, turn by turn.
    """
    ship_package(repaired.sparkSession)
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    rows = repaired.select(
        "conv_id", "place", F.col("turn").cast("long").alias("turn"), F.substring("role", 1, 1).alias("initial"), "fault", "cost",
        F.array_join("edits.edit", "").alias("audit"), F.when(F.size("messages") > 0, lines).alias("lines"),
    )
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {dict(repaired.dtypes)['conv_id']}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault, cost, audit, lines in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault", "cost", "audit", "lines"))):
                if report is None or conv_id != current:
                    done += [report] * (report is not None)
                    current, report = conv_id, Report(conv_id)
                report.add(turn, initial, fault, cost, audit, lines)
            yield batch_of(done)
        yield batch_of([report] * (report is not None))

    def batch_of(reports: list[Report]) -> pa.RecordBatch:
        found = [(r.conv_id, *(r.counts[c] for c in counts), "".join(r.audit), r.checksum.hexdigest()) for r in reports]
        names, kinds = ["conv_id", *counts, "audit", "repaired_sha256"], [pa.int64()] * (1 + len(counts)) + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * len(names), kinds)], names)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(read, schema)


class Report:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit, self.checksum = conv_id, [], hashlib.sha256()
        self.counts: dict[str, int] = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turn, self.initial, self.begun = None, None, False

    def add(self, turn: int | None, initial: str | None, fault: str | None, cost: int, audit: str, lines: str | None) -> None:
        if self.audit and f"{self.initial}{initial}" not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None:
            self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        if fault:
            self.counts[fault] += 1
        self.counts["cost"] += cost
        self.audit.append(audit)
        self.initial = initial
        if lines is not None:
            self.checksum.update(f"\n{lines}".encode() if self.begun else lines.encode())
            self.begun = True
