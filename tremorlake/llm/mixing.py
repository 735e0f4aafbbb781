"""Mixing documents of overlapping sources to target weights, by minimum-cost flow.

Documents are aggregated by the set of sources that they belong to. A flow routes their
words from these patterns to the sources' quotas. Taking a pattern's words a second time
costs more than the first, and a third time more than the second, so repetition is spread
as evenly as the quotas allow. The flow says how many words each pattern gives; documents
are then chosen by a seeded hash until that many words are reached.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.session import cut_lineage

MAX_REPEATS = 3
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words, which blanks and the control characters tab to carriage return separate; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(total: int, sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Share `total` words by weight, with no target above `repeats` times its source's size.

    What a target exceeds its limit by is shared again among the others, by weight.
    """
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        unit = rest / sum(weights[k] for k in free)
        over = {k for k in free if unit * weights[k] > repeats * sizes[k]}
        for k in over or free:
            targets[k] = float(repeats * sizes[k]) if over else unit * weights[k]
        rest -= sum(targets[k] for k in over)
        free = free - over if over else set()
    return targets


def route(patterns: list[tuple[tuple[int, ...], int]], targets: list[int], repeats: int = MAX_REPEATS) -> list[list[int]]:
    """Words that each pattern (its sources, its size) gives in each repetition, by minimum-cost flow.

    The r-th repetition costs r - 1 a word. Since costs are convex, cheaper ones are used up
    first: adding the repetitions one after another and extending the flow along free paths
    gives the least total cost.
    """
    count, given = len(patterns), [[0] * repeats for _ in patterns]
    flow: dict[tuple[int, int], int] = {}
    members: dict[int, list[int]] = {}
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(p)
    open_quota = list(targets)
    for repeat in range(repeats):
        for start in range(count):
            while (room := patterns[start][1] - given[start][repeat]) > 0:
                # The shortest path from this pattern to a source with an open quota; words that other
                # patterns sent to a source can be sent elsewhere instead.
                before: dict[tuple[str, int], tuple[str, int] | None] = {("pattern", start): None}
                queue, end = deque(before), None
                while queue and end is None:
                    node = queue.popleft()
                    if node[0] == "pattern":
                        steps = [("source", s) for s in patterns[node[1]][0]]
                    elif open_quota[node[1]] > 0:
                        end, steps = node, []
                    else:
                        steps = [("pattern", p) for p in members[node[1]] if flow.get((p, node[1]), 0) > 0]
                    for step in steps:
                        if step not in before:
                            before[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while before[path[-1]] is not None:
                    path.append(before[path[-1]])
                edges = list(zip(path[1:], path))
                back = [flow[b[1], a[1]] for a, b in edges if a[0] == "source"]
                amount = min([room, open_quota[end[1]], *back])
                for a, b in edges:
                    key, sign = ((a[1], b[1]), 1) if a[0] == "pattern" else ((b[1], a[1]), -1)
                    flow[key] = flow.get(key, 0) + sign * amount
                open_quota[end[1]] -= amount
                given[start][repeat] += amount
    return given


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Choose documents, some of them several times, so that sources reach their shares of all words.

    `source` is a string, or an array of them for documents that belong to several. Sources in
    code point order (null last) weigh `weights` in turn and share the words of all documents;
    see capped_targets. Returns one row per document: doc_id, size (its words), source_size and
    target (of its source; of its first one if it has several), taken (size times the number of
    times it is taken, 0 if it is left out). Documents without words are taken no time. Rows that repeat are documents of their own. The same rows and seed give the same choice.
    Only one total per distinct set of sources is held on the driver.
    """
    several = dict(docs.dtypes)["source"].startswith("array")
    own = F.coalesce("source", F.array(F.lit(None).cast("string"))) if several else F.array("source")
    ticket = F.xxhash64(F.lit(seed), "doc_id")
    columns = {"_sources": F.array_sort(F.array_distinct(own)), "_size": word_count(F.col("text")), "_ticket": ticket, "_bucket": F.pmod(ticket, F.lit(BUCKETS))}
    sized = cut_lineage(docs.select("doc_id", *[c.alias(name) for name, c in columns.items()]))
    buckets = cut_lineage(sized.groupBy("_sources", "_bucket").agg(F.sum("_size").alias("words")))
    totals = [(r["_sources"], r["words"]) for r in buckets.groupBy("_sources").agg(F.sum("words").alias("words")).collect()]

    names = sorted({s for sources, _ in totals for s in sources}, key=lambda s: (s is None, s or ""))
    number = {s: k for k, s in enumerate(names)}
    totals = sorted((tuple(sorted(number[s] for s in sources)), words) for sources, words in totals if sources)
    sizes = [sum(words for sources, words in totals if k in sources) for k in range(len(names))]
    targets = capped_targets(sum(words for _, words in totals), sizes, [weights[k % len(weights)] for k in range(len(names))], repeats)
    given = [sum(g) for g in route(totals, [round(t) for t in targets], repeats)]
    plan = docs.sparkSession.createDataFrame(
        [([names[k] for k in sources], sizes[sources[0]], targets[sources[0]], g // max(1, words), g % max(1, words)) for (sources, words), g in zip(totals, given)],
        "_sources array<string>, source_size long, target double, _times long, _rest long",
    ).withColumn("_sources", F.array_sort("_sources"))

    # Words that are taken once more come from documents in the order of their tickets. Sums per bucket
    # of tickets show where the rest is reached; only that bucket is put in order.
    running = Window.partitionBy("_sources").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    reached = buckets.withColumn("_after", F.sum("words").over(running)).join(plan, "_sources").where(F.col("_after") > F.col("_rest"))
    last = reached.groupBy("_sources").agg(F.min("_bucket").alias("_last"), F.min(F.struct("_bucket", (F.col("_after") - F.col("words")).alias("n")))["n"].alias("_before"))
    # These tables have a row per set of sources, as few as the totals above.
    placed = sized.join(F.broadcast(plan.join(last, "_sources", "left")), "_sources", "left")
    within = Window.partitionBy("_sources").orderBy("_ticket", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("_before") + F.sum("_size").over(within) - F.col("_size") / 2 <= F.col("_rest")
    edge = F.coalesce(F.col("_bucket") == F.col("_last"), F.lit(False))
    others = placed.where(~edge).withColumn("_more", F.coalesce(F.col("_bucket") < F.col("_last"), F.lit(False)))
    chosen = cut_lineage(others.unionByName(placed.where(edge).withColumn("_more", fits)))

    # One document more or less then brings each total as near to its rest as one document can.
    gaps = chosen.groupBy("_sources").agg((F.first("_rest") - F.sum(F.when(F.col("_more"), F.col("_size")).otherwise(0))).alias("_gap"))
    change = F.when(F.col("_more"), -F.col("_size")).otherwise(F.col("_size"))
    off = F.abs(F.col("_gap") - change)
    swaps = chosen.join(F.broadcast(gaps), "_sources").where(off < F.abs("_gap")).groupBy("_sources").agg(F.min(F.struct(off.alias("off"), "_ticket", "doc_id")).alias("_swap"))
    swapped = F.coalesce((F.col("_swap._ticket") == F.col("_ticket")) & F.col("_swap.doc_id").eqNullSafe(F.col("doc_id")), F.lit(False))
    final = chosen.join(F.broadcast(swaps), "_sources", "left").withColumn("_more", F.col("_more") != swapped)
    taken = F.col("_size") * (F.coalesce("_times", F.lit(0)) + F.col("_more").cast("long"))
    return final.select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken.alias("taken"))
