"""Nearest neighbours through a few stable projections and a kd-tree.

Projections on random Gaussian directions keep distances in distribution: a projected
squared distance divided by the true one follows a chi-square law. Points are therefore
visited by projected distance and verified in full, until a point that is nearer than those
found would have been projected nearer already, with the given confidence.

A kd-tree on a bounded sample cuts the projected space into cells, which Spark works on in
parallel. A query is first answered in its own cell and then only sent to the cells that the
same test cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.groups import map_groups
from tremorlake.session import cut_lineage, ship_package

PROJECTIONS = 8
CELL_ROWS = 4096
SAMPLE_ROWS = 50_000
LEAF = 32


def chi_square_quantile(share: float, degrees: int = PROJECTIONS) -> float:
    """The value below which a chi-square variable with an even number of degrees lies with probability `share`."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def kd_boxes(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Split points at medians of their widest side until each leaf has at most `most`.

    Returns the order of the points by leaf, and where each leaf starts in it.
    """
    order, starts, open_leaves = np.arange(len(points)), [], [(0, len(points))]
    while open_leaves:
        a, b = open_leaves.pop()
        inside = points[order[a:b]]
        if b - a <= most:
            starts.append(a)
            continue
        side, middle = np.argmax(inside.max(axis=0) - inside.min(axis=0)), (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(inside[:, side], middle)]
        open_leaves += [(a, a + middle), (a + middle, b)]
    return order, np.array(sorted(starts) + [len(points)])


def box_distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    gap = np.maximum(0, np.maximum(low - point, point - high))
    return (gap * gap).sum(axis=1)


def nearest_in_cell(ids, vectors, projected, queries, query_vectors, query_projected, limits, count: int, quantile: float):
    """For each query the `count` nearest vectors of one cell, as (query position, id, distance)."""
    order, at = kd_boxes(projected, LEAF)
    ids, vectors, projected = ids[order], vectors[order], projected[order]
    low, high = np.minimum.reduceat(projected, at[:-1]), np.maximum.reduceat(projected, at[:-1])
    found = []
    for q in range(len(queries)):
        near = box_distances(low, high, query_projected[q])
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        bound, step = limits[q], 4
        leaves = np.argsort(near, kind="stable")
        for k in range(0, len(leaves), step):
            if near[leaves[k]] > quantile * bound * bound:
                break
            rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in leaves[k : k + step]])
            rows = rows[ids[rows] != queries[q]]
            away = vectors[rows] - query_vectors[q]
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, np.sqrt((away * away).sum(axis=1))])
            first = np.lexsort((best_ids, best))[:count]
            best_ids, best = best_ids[first], best[first]
            if len(best) == count:
                bound = min(bound, best[-1])
        found += [(q, i, d) for i, d in zip(best_ids.tolist(), best.tolist())]
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, v) whose vectors are neither null nor zero and hold finite numbers only."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("v"))


def matrix(column, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width) if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_neighbours(vectors: DataFrame, every: int = 100, count: int = 10, confidence: float = 0.99, seed: int = 7) -> DataFrame:
    """The `count` nearest vectors, by Euclidean distance, of each row whose vec_id is divisible by `every`.

    Returns query_id, rank (from 1), vec_id and score (the distance in double precision), ties
    by smaller vec_id. A query is no neighbour of itself; with fewer candidates all are given.
    Each true neighbour is missed with a probability of at most 1 - confidence. Vectors that
    are null, zero or not finite take no part; all others must have the same length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = cut_lineage(usable(vectors))
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(min(total, SAMPLE_ROWS)).toArrow()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    width = len(sample["v"][0])
    directions = np.random.default_rng(seed).standard_normal((width, PROJECTIONS))
    points, quantile = matrix(sample["v"], width) @ directions, chi_square_quantile(confidence)
    order, at = kd_boxes(points, max(1, CELL_ROWS * len(points) // total))
    # Cells are told apart by their centres, so a point outside the sample belongs to the nearest one.
    centres = np.add.reduceat(points[order], at[:-1]) / np.diff(at)[:, None]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = matrix(batch["v"], width) @ directions
            cell = np.zeros(len(projected), np.int64)
            for k in range(0, len(projected), 512):
                part = projected[k : k + 512]
                cell[k : k + 512] = np.argmin((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(cell), batch["id"], batch["v"], pa.FixedSizeListArray.from_arrays(projected.ravel(), PROJECTIONS).cast(pa.list_(pa.float64()))], ["cell", "id", "v", "p"])

    placed = cut_lineage(rows.mapInArrow(place, "cell long, id long, v array<double>, p array<double>"))
    # A cell with many equal vectors is dealt out over several parts.
    sides = [f(F.get("p", F.lit(k))).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(PROJECTIONS)]
    # Broadcast: there are at most as many cells as sampled rows, each a few numbers (under 10 MB in all).
    cells = F.broadcast(cut_lineage(placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts"), *sides)))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    data = placed.join(F.broadcast(cells.select("cell", "parts")), "cell").select("cell", part.alias("part"), "id", "v", "p", F.lit(None).cast("double").alias("within"))
    queries = placed.where(F.col("id") % every == 0)
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")

    def answer(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, v, p = table["id"].to_numpy(), matrix(table["v"], width), matrix(table["p"], PROJECTIONS)
        within = table["within"].to_numpy()
        found = []
        for a, b in zip(starts[:-1], starts[1:]):
            asked = np.isnan(within[a:b])
            d, q = np.flatnonzero(asked) + a, np.flatnonzero(~asked) + a
            if len(d) and len(q):
                found += [(int(ids[q[k]]), i, x) for k, i, x in nearest_in_cell(ids[d], v[d], p[d], ids[q], v[q], p[q], within[q], count, quantile)]
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def search(asked: DataFrame) -> DataFrame:
        return map_groups(data.unionByName(asked), ["cell", "part"], answer, "query_id long, vec_id long, score double")

    top = lambda found: found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, count).alias("best"))
    columns = ["cell", "part", "id", "v", "p", "within"]
    home = queries.join(F.broadcast(cells.select("cell", "parts")), "cell").select("*", each_part, F.lit(float("inf")).alias("within")).select(columns)
    first = cut_lineage(search(home))
    within = F.when(F.size("best") == count, F.element_at("best", -1)["score"]).otherwise(float("inf"))
    bounded = queries.join(top(first).select(F.col("query_id").alias("id"), within.alias("within")), "id", "left").fillna(float("inf"), ["within"])
    gap = lambda k: F.greatest(F.lit(0.0), F.col(f"low{k}") - F.get("p", F.lit(k)), F.get("p", F.lit(k)) - F.col(f"high{k}"))
    apart = sum((gap(k) * gap(k) for k in range(1, PROJECTIONS)), gap(0) * gap(0))
    # The stated queries meet the list of cells, not the vectors in them.
    reach = bounded.withColumnRenamed("cell", "home").join(cells, (F.col("home") != F.col("cell")) & (apart <= quantile * F.col("within") * F.col("within")))
    best = top(first.unionByName(search(reach.select("*", each_part).select(columns))))
    return best.select("query_id", F.posexplode("best").alias("k", "one")).select("query_id", (F.col("k") + 1).alias("rank"), "one.vec_id", "one.score")
