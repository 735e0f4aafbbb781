"""Repair of conversations whose roles do not alternate, at the least cost, and their rendering.

A conversation may begin with a system turn and then alternates between user and assistant.
Each given turn keeps its role or gets another one, continues the turn before it, or follows
an empty turn that is put in. Dynamic programming over the last role finds the cheapest
legal sequence.

Long conversations are cut into blocks of turn numbers. The cheapest costs between a block's
first and last role are found for all blocks in parallel and then chained, so no task needs
a whole conversation.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.groups import map_groups
from tremorlake.session import cut_lineage, ship_package

ROLES = ("system", "user", "assistant")
START = len(ROLES)
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, UNKNOWN, INSERT, RELABEL = 1.0, 1.0, 2.0, 3.0
BLOCK_TURNS = 1024


@lru_cache(maxsize=None)
def turn_cost(given: int | None, before: int, role: int) -> tuple[float, int | None]:
    """Cost of writing a turn given as `given` (None: no known role) as `role` after `before`, and the role of an empty turn put in."""
    cost = UNKNOWN if given is None else RELABEL * (given != role)
    if role in FOLLOWS[before]:
        return cost, None
    if role == before:
        return cost + MERGE, None
    between = [r for r in FOLLOWS[before] if role in FOLLOWS[r]]
    return (cost + INSERT, between[0]) if between else (float("inf"), None)


def cheapest(given: list[int | None], entry: int) -> tuple[np.ndarray, list[list[int]]]:
    """Least cost to end in each role after an entry role, and the role before each role at every turn."""
    costs, back = {entry: 0.0}, []
    for g in given:
        options = [min((c + turn_cost(g, s, r)[0], s) for s, c in costs.items()) for r in range(START)]
        costs, choice = {r: c for r, (c, _) in enumerate(options)}, [s for _, s in options]
        back.append(choice)
    return np.array([costs.get(r, float("inf")) for r in range(START)]), back


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Give every conversation a legal sequence of roles and render it.

    `turns` has conv_id, turn, role and text. Returns one row per given turn: conv_id, turn,
    place (order within the block, also among rows of equal turn number), role as given, new_role,
    action (keep, relabel or merge; with "+insert" if an empty turn goes before it) and piece.
    The pieces of a conversation in order of turn and place, joined, are its rendered text.
    Repeated rows are turns of their own and merge. A null text is empty; a null or unknown
    role may become any role; null turn numbers come first. Markers inside texts are broken up by a blank, so
    a text cannot open or close a turn. Rows without conv_id form one conversation.
    """
    ship_package(turns.sparkSession)
    known = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim("role")))
    rows = turns.select("conv_id", F.coalesce("conv_id", F.lit(-1)).cast("long").alias("conv"), F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 60))).cast("long").alias("block"), "turn", "role", F.coalesce(known - 1, F.lit(-1)).cast("int").alias("given"), "text")
    order = ("turn", "role", "text")
    codes = lambda table, a, b: [None if g < 0 else g for g in table["given"].slice(a, b - a).to_pylist()]

    def span_costs(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        found = [np.concatenate([cheapest(codes(table, a, b), s)[0] for s in range(START + 1)]) for a, b in zip(at[:-1], at[1:])]
        first = pa.array(at[:-1])
        return pa.RecordBatch.from_arrays([table["conv"].take(first).combine_chunks(), table["block"].take(first).combine_chunks(), pa.array([f.tolist() for f in found], pa.list_(pa.float64()))], ["conv", "block", "costs"])

    def chain(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        entries, exits, ends = [], [], []
        costs = np.array(table["costs"].to_pylist()).reshape(-1, START + 1, START)
        for a, b in zip(at[:-1], at[1:]):
            total, back = np.array([np.inf] * START + [0.0]), []
            for k in range(a, b):
                options = total[:, None] + costs[k]
                back.append(options.argmin(axis=0))
                total = np.append(options.min(axis=0), np.inf)
            role, path = int(total.argmin()), []
            for choice in reversed(back):
                path.append((int(choice[role]), role))
                role = int(choice[role])
            entries += [e for e, _ in reversed(path)]
            exits += [x for _, x in reversed(path)]
            ends += [False] * (b - a - 1) + [True]
        return pa.RecordBatch.from_arrays([table["conv"].combine_chunks(), table["block"].combine_chunks(), pa.array(entries, pa.int32()), pa.array(exits, pa.int32()), pa.array(ends, pa.bool_())], ["conv", "block", "entry", "exit", "ends"])

    def render(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        places, roles, actions, pieces = [], [], [], []
        texts = table["text"].to_pylist()
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            given, entry, role = codes(table, a, b), table["entry"][a].as_py(), table["exit"][a].as_py()
            path = [role]
            for choice in reversed(cheapest(given, entry)[1]):
                path.append(choice[path[-1]])
            path = path[::-1]
            for k in range(b - a):
                before, role = path[k], path[k + 1]
                inserted, merged = turn_cost(given[k], before, role)[1], before == role
                text = (texts[a + k] or "").replace("<|im_", "<| im_")
                piece = "\n" if merged else "" if before == START else "<|im_end|>\n"
                if inserted is not None:
                    piece += f"<|im_start|>{ROLES[inserted]}\n<|im_end|>\n"
                piece += text if merged else f"<|im_start|>{ROLES[role]}\n{text}"
                if k == b - a - 1 and table["ends"][a].as_py():
                    piece += "<|im_end|>\n"
                places.append(k)
                roles.append(ROLES[role])
                actions.append(("merge" if merged else "keep" if given[k] == role else "relabel") + "+insert" * (inserted is not None))
                pieces.append(piece)
        own = [table[c].combine_chunks() for c in ("conv_id", "turn", "role")]
        return pa.RecordBatch.from_arrays([*own[:2], pa.array(places, pa.int32()), own[2], *(pa.array(c, pa.string()) for c in (roles, actions, pieces))], ["conv_id", "turn", "place", "role", "new_role", "action", "piece"])

    costs = map_groups(rows.select("conv", "block", "turn", "role", "given", "text"), ["conv", "block"], span_costs, "conv long, block long, costs array<double>", order)
    blocks = cut_lineage(map_groups(costs, ["conv"], chain, "conv long, block long, entry int, exit int, ends boolean", ("block",)))
    types = dict(turns.dtypes)
    result = f"conv_id {types['conv_id']}, turn {types['turn']}, place int, role string, new_role string, action string, piece string"
    return map_groups(rows.join(blocks, ["conv", "block"]), ["conv", "block"], render, result, order)
