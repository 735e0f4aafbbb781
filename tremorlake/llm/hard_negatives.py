"""Hard negatives for contrastive training, found through one-bit codes of rotated vectors.

A vector, turned by a random rotation, is stored as the signs of its components and its
alignment, the length of its part along that sign vector. The inner product with an anchor is
then known up to the part across: popcounts over the bit planes of the anchor estimate the
product along the signs, and the Cauchy-Schwarz inequality bounds the rest. Such an interval
always holds the true score, so a vector whose interval rules it out is safely left out, and
only the others are scored, in whole numbers.

Anchors meet all rows in blocks of bounded size, each of which is one group of a Spark shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.groups import map_groups
from tremorlake.session import cut_lineage, ship_package

SCALE = 256
PLANES = 6
BLOCK_VALUES = 1 << 19
CODED = "id long, label long, width int, code binary, along double, across double, v array<long>"
BLOCK = ["width", "block", "anchor_block"]


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def packed_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    room = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    room[:, : bits.shape[1]] = bits
    return np.packbits(room, axis=1).view(np.uint64)


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector the signs once rotated, and its lengths along and across the sign vector."""
    turned = vectors @ rotation(vectors.shape[1])
    along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return packed_bits(turned > 0), along, np.sqrt(np.maximum(0, (turned * turned).sum(axis=1) - along**2))


def score_intervals(codes: np.ndarray, along: np.ndarray, across: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of each coded vector's inner product with the anchor."""
    width, turned = len(anchor), anchor @ rotation(len(anchor))
    low, step = turned.min(), max(np.ptp(turned) / ((1 << PLANES) - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint64)
    error, length = np.linalg.norm(turned - low - step * levels), np.linalg.norm(turned)
    planes = packed_bits((levels >> np.arange(PLANES, dtype=np.uint64)[:, None]) & np.uint64(1))
    positive = sum((np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << k for k, plane in enumerate(planes)), np.int64(0))
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    estimate = (low * (2 * ones - width) + step * (2 * positive - int(levels.sum()))) / np.sqrt(width)
    beside = np.sqrt(np.maximum(0, length**2 - np.maximum(0, np.abs(estimate) - error) ** 2))
    # The last term is far above the rounding errors of the rotation.
    reach = along * error + across * beside + 1e-9 * (along + across) * length + 1e-6
    return along * estimate - reach, along * estimate + reach


def highest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def reaches(upper: np.ndarray, lower: np.ndarray, count: int) -> np.ndarray:
    """Which upper bounds reach the count-th highest of the lower bounds."""
    return upper >= (np.partition(lower, -count)[-count] if len(lower) >= count else -np.inf)


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers, as codes and whole numbers floor(256 * x)."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & whole)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.size("embedding").alias("width"), F.col("embedding").cast("array<double>").alias("v"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                v = np.floor(SCALE * rows["v"].flatten().to_numpy().reshape(-1, width)).astype(np.int64)
                codes, along, across = sign_codes(v)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * width, pa.int32()), pa.array(v.ravel()))
                code = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["id"], rows["label"], rows["width"], code, pa.array(along), pa.array(across), lists], [c.split()[0] for c in CODED.split(", ")])

    return rows.mapInArrow(encode, CODED)


def search_blocks(rows: DataFrame, anchors: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Apply `choose` to every anchor and every block of rows.

    `anchors` has the columns of `rows` and `positives`, an array of (score, id). `choose` gets a
    block's ids, labels, lower and upper bounds, a function that scores chosen positions, and the
    anchor's id, label and positives. It returns result rows without the anchor's id.
    """
    total, asked = (df.agg(F.coalesce(F.sum(F.col("width").cast("long")), F.lit(0))).first()[0] for df in (rows, anchors))
    blocks, anchor_blocks = max(1, -(-total // BLOCK_VALUES)), max(1, -(-asked // BLOCK_VALUES))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    data = rows.select("*", own(blocks).alias("block"), each(anchor_blocks).alias("anchor_block"), F.lit(None).cast("array<struct<score:long,id:long>>").alias("positives"))
    queries = anchors.select("*", each(blocks).alias("block"), own(anchor_blocks).alias("anchor_block"))
    names = [c.split()[0] for c in schema.split(", ")]

    def search(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        found: list[tuple] = []
        is_anchor = table["positives"].is_valid().to_numpy()
        ids, labels, along, across = (table[c].to_numpy() for c in ("id", "label", "along", "across"))
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            d, q = np.flatnonzero(~is_anchor[a:b]) + a, np.flatnonzero(is_anchor[a:b]) + a
            if not len(d) or not len(q):
                continue
            v = table["v"].slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
            codes = np.frombuffer(b"".join(table["code"].take(pa.array(d)).to_pylist()), np.uint64).reshape(len(d), -1)
            for k in q.tolist():
                low, high = score_intervals(codes, along[d], across[d], v[k - a])
                positives = [(p["score"], p["id"]) for p in table["positives"][k].as_py()]
                exact = lambda chosen: v[d[chosen] - a] @ v[k - a]
                found += [(int(ids[k]), *row) for row in choose(ids[d], labels[d], low, high, exact, int(ids[k]), int(labels[k]), positives)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names)

    return map_groups(data.unionByName(queries), BLOCK, search, schema)


def first_ranked(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
    """The `count` highest-scored rows of each group, with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    `vectors` has vec_id, label and embedding. A score is the inner product of two vectors of whole
    numbers floor(256 * x); higher comes first, ties go to the smaller vec_id. Anchors are the rows
    whose vec_id is divisible by `every`. An anchor's positives are its first `positives` other rows
    of the same label. For each of them, the result has the first `negatives` rows of other labels
    with scores from `least` to `most` percent of the positive's: anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score. If there are fewer rows, all are returned.

    Rows with a null label, a null or empty vector, or a component that is null or not finite take
    no part. Vectors of different lengths are never compared. Rows that repeat a vec_id count each,
    but never as others of themselves. Other columns are not read. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = cut_lineage(integer_vectors(vectors))
    anchors = rows.where(F.col("id") % every == 0)

    def choose_positives(ids, labels, low, high, exact, anchor, label, _):
        own = np.flatnonzero((labels == label) & (ids != anchor))
        own = own[reaches(high[own], low[own], positives)]
        scores = exact(own)
        return [(int(ids[own[k]]), int(scores[k])) for k in highest(scores, ids[own], positives)]

    def choose_negatives(ids, labels, low, high, exact, anchor, label, chosen):
        other, wanted = (labels != label) & (ids != anchor), np.zeros(len(ids), bool)
        for score, _ in chosen:
            start, end = least * score / 100, most * score / 100
            near = np.flatnonzero(other & (high >= start) & (low <= end))
            inside = near[(low[near] >= start) & (high[near] <= end)]
            wanted[near[reaches(high[near], low[inside], negatives)]] = True
        near = np.flatnonzero(wanted)
        scores, near_ids, result = exact(near), ids[near], []
        for score, positive in chosen:
            fit = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
            result += [(positive, int(near_ids[k]), score, int(scores[k])) for k in fit[highest(scores[fit], near_ids[fit], negatives)]]
        return result

    none = F.array().cast("array<struct<score:long,id:long>>")
    alike = search_blocks(rows, anchors.withColumn("positives", none), choose_positives, "anchor_id long, positive_id long, positive_score long")
    alike = first_ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = alike.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_score").alias("score"), F.col("positive_id").alias("id"))).alias("positives"))
    known = cut_lineage(anchors.join(chosen, "id").select(*anchors.columns, "positives"))
    found = search_blocks(rows, known, choose_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
