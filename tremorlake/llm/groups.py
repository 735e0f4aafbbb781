"""Work on groups of rows in Arrow batches, and connected components, without any oversized group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.session import cut_lineage

# Rows of two numbers, about 40 bytes each in a broadcast: 80 MB at most.
BROADCAST_ROWS = 2_000_000


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Apply `function` to whole groups of rows that agree in the long columns `keys`, sorted by `order`.

    It gets a table of several complete groups and the row where each begins (with one more
    entry for the end), so that small groups cost no call each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            change = changes(batch)
            same = bool(held) and all(held[-1][k][-1] == batch[k][0] for k in keys)
            if same and not len(change):
                held.append(batch)
                continue
            cut = int(change[-1]) if len(change) else 0
            held.append(batch.slice(0, cut))
            yield from whole(held)
            held = [batch.slice(cut)]
        yield from whole(held)

    def changes(table) -> np.ndarray:
        columns = [table[k].to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table[k].to_numpy() for k in keys]
        return np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1

    def whole(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := sum(b.num_rows for b in held):
            table = pa.Table.from_batches([b for b in held if b.num_rows]).combine_chunks()
            yield function(table, np.concatenate([[0], changes(table), [rows]]))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each row's connected part."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        if root[k] < 0:
            front = np.zeros(len(linked), bool)
            front[k] = True
            while front.any():
                root[front] = k
                front = linked[front].any(axis=0) & (root < 0)
    return root


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """The side of a join that has `rows` narrow rows: sent to all executors only if they are few."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def link_groups(members: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch], limit: int, finer: DataFrame | None = None) -> DataFrame:
    """Links that connect all members of each group that `compare` connects, as rows (id, root, place).

    `members` has the long columns grp and id and whatever `compare` reads. `compare` gets sorted
    groups (see map_groups) of a few times `limit` rows at most, links all pairs in each, and
    returns for every row the smallest id of its connected part. A larger group is dealt out
    over blocks, with its smallest id in all of them. What a block does not connect to that id
    is then compared with every block, so that no link is missed and rows that are already
    connected are never paired with each other. Rows of one place were linked in one comparison.

    `finer` has groups (grp, id) in which all that may be linked meets, for groups of which more than
    `limit` rows are left unconnected, such as long chains. Each id must then be in one group only.
    """
    schema = "grp long, block long, part long, id long, root long"
    place = ["grp", "block", "part"]
    other = [c for c in members.columns if c not in ("grp", "id")]
    sizes = members.groupBy("grp").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1")
    sized = cut_lineage(members.join(sizes, "grp"))
    columns = lambda df: df.select(*place, "id", *other)
    result = lambda df: df.where("id <> root").select("id", "root", F.xxhash64(*place, "root").alias("place"))
    small = map_groups(columns(sized.where(F.col("size") <= limit).withColumns({"block": F.lit(0).cast("long"), "part": F.lit(0).cast("long")})), place, compare, schema)
    large = sized.where(F.col("size") > limit)
    if large.isEmpty():
        return result(small)
    blocks = F.ceil(F.col("size") / limit)
    dealt = large.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("id"), blocks), "part": F.lit(0).cast("long")})
    hubs = dealt.where("id = hub").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    first = cut_lineage(map_groups(columns(dealt.where("id <> hub").unionByName(hubs)), place, compare, schema))
    # The hub has the group's smallest id, so it is the root of all that is connected to it.
    apart = dealt.join(first.select("grp", "id", "root"), ["grp", "id"]).where("root <> hub").drop("root")
    parts = apart.groupBy("grp").agg(F.ceil(F.count("*") / limit).alias("parts"))
    found, met = small.unionByName(first), None
    if finer is not None:
        parts = cut_lineage(parts)
        loose = parts.where("parts > 1").select("grp")
        if not loose.isEmpty():
            met = link_groups(finer.join(dealt.join(loose, "grp").select("id", *other), "id"), compare, limit)
            parts = parts.where("parts = 1")
    apart = apart.join(parts, "grp").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
    asked = apart.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    facing = dealt.join(parts, "grp").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    second = map_groups(columns(facing.unionByName(asked)).dropDuplicates([*place, "id"]), place, compare, schema)
    found = result(found.unionByName(second))
    return found if met is None else found.unionByName(met)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (id, root): one row per linked id with its component's smallest id.

    Alternates two steps until every id points straight at its smallest: each id's larger
    neighbours take over its smallest neighbour, then its smaller ones do. Rows stay in Spark.
    """
    a, b = F.col("a"), F.col("b")
    edges = cut_lineage(links.select(F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b")).where(a != b).distinct())
    while True:
        tied = edges.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        if tied.where("n > 1").isEmpty() and edges.join(edges.select(b.alias("a")).distinct(), "a", "left_semi").isEmpty():
            return edges.select(a.alias("id"), b.alias("root"))
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        up = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(b.alias("a"), F.col("m").alias("b")).where(a != b)
        edges = cut_lineage(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
