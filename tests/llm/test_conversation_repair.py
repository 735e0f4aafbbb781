import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from tremorlake.llm.conversation_repair import repair_reports, repair_turns

INK = re.compile(r"[^\x20\x09-\x0D]")
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least cost and first audit of turns (initial, must go, truncated), and the repaired initials, by trying every edit."""

    @cache
    def best(k, last, put_in):
        found = []
        if put_in < 3:
            cost, audit, roles = best(k, FOLLOWS[last], put_in + 1)
            found.append((cost + 3, "I" + audit, FOLLOWS[last] + roles))
        if k == len(turns):
            return min(found + [(0 if last in ("", "a") else 1e9, "", "")])
        initial, gone, truncated = turns[k]
        cost, audit, roles = best(k + 1, last, 0)
        found.append((cost + 4, "D" + audit, roles))
        if not gone:
            cost, audit, roles = best(k + 1, FOLLOWS[last], 0)
            found.append((cost + 3 + 3 * truncated, "R" + audit, FOLLOWS[last] + roles))
            if initial == FOLLOWS[last] or (initial, last) == ("s", ""):
                cost, audit, roles = best(k + 1, initial, 0)
                found.append((cost + 3 * truncated, "K" + audit, initial + roles))
        return min(found)

    # Filled from the end, so that long conversations need no deep recursion.
    for k in reversed(range(len(turns))):
        for last in FOLLOWS:
            best(k, last, 0)
    return best(0, "", 0)


def expected(rows):
    """The report of one conversation's rows (turn, role, text), given in order."""
    seen, faults, turns = set(), dict(blank=0, duplicate=0, truncated=0), []
    for _, role, text in rows:
        ink = INK.findall(text or "")
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(((role or " ")[0], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, roles = cheapest(tuple(turns))
    name, lines, k, made = {"s": "system", "u": "user", "a": "assistant"}, [], 0, iter(roles)
    for edit in audit:
        if edit != "D":
            role = next(made)
            lines.append(f"{name[role]}:{'' if edit == 'I' else rows[k][2]}" if edit != "K" else f"{rows[k][1]}:{rows[k][2]}")
        k += edit != "I"
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversation(draw, length):
    """Turns made up for the test, many of them faulty."""
    texts = ["Yes.", "No!", "And then", " \t", "", "Why?  ", "one", "two."]
    role = lambda: draw.choice(["user", "assistant"] * 3 + ["system", "tool"])
    return [(k + draw.randint(0, 1) * (k % 7 == 0), role(), draw.choice(texts) if draw.random() < 0.3 else f"Line {k}{draw.choice('..?x')}") for k in range(length)]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, (r[2] or "").encode()))


def reports(spark, conversations):
    rows = [(c, *r) for c, turns in conversations.items() for r in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    frame = frame.selectExpr("*", "'x' as place", "0 as symbol", "'y' as edits")
    return {r.conv_id: tuple(r)[1:] for r in repair_reports(repair_turns(frame)).collect()}


def test_repairs_are_the_cheapest_and_first_by_name(spark):
    draw = random.Random(11)
    conversations = {c: made_up_conversation(draw, draw.randint(1, 14)) for c in range(400)}
    assert reports(spark, conversations) == {c: expected(in_order(rows)) for c, rows in conversations.items()}


def test_a_conversation_over_many_partitions(spark):
    draw = random.Random(12)
    conversations = {1: made_up_conversation(draw, 9), 2: made_up_conversation(draw, 4000), 3: made_up_conversation(draw, 6)}
    assert reports(spark, conversations) == {c: expected(in_order(rows)) for c, rows in conversations.items()}


def test_odd_turns(spark):
    conversations = {
        1: [(None, "user", "Hi."), (None, None, "Hm."), (3, "assistant", None), (3, "assistant", "x" * 300_000 + ".")],
        2: [(1, "user", "Hi.")] * 3,
        3: [(1, "system", "Be kind.")],
        None: [(1, "user", "Hi."), (2, "assistant", "Hello.")],
    }
    assert reports(spark, conversations) == {c: expected(in_order(rows)) for c, rows in conversations.items()}
    assert reports(spark, {}) == {}


def test_messages_hold_the_repaired_conversation(spark):
    rows = [(7, 1, "user", "One."), (7, 2, "user", "Two."), (7, 3, "assistant", " "), (7, 4, "assistant", "Three.")]
    found = repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).orderBy("place").select("fault", F.expr("array_join(edits.edit, '')"), "messages").collect()
    assert [tuple(r)[:2] for r in found] == [(None, "K"), (None, "IK"), ("blank", "D"), (None, "K")]
    assert [tuple(m) for r in found for m in r.messages] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three.")]
