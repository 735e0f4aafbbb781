"""Near-duplicate documents by a chosen-path join of their shingle sets.

Each document is a set of five-word shingles. Independent trees branch the documents by
selected minwise tokens (the shingle that comes first under a random order), so documents
that share much of their sets meet in a node of some tree with high probability. A node
with few documents is compared exhaustively; a larger one is branched again, unless most of its
documents are like its first one. Comparison in the nodes uses short sketches and only groups
documents that may be linked. Every group is then confirmed on the full shingle sets.

Each tree has minwise tokens of its own for every level. For a pair at the lowest threshold,
0.80, the chance to meet in none of the ten trees is one in ten million if its nodes are small
at once, and one in 220,000 if they stay large through all branchings. The chance that
sketches reject a pair at the threshold is below one in a hundred thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.groups import components, link_groups, local_roots, small_side
from tremorlake.llm.words import mixed, shingles, signed, split_words, text_chunks, word_hashes
from tremorlake.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
TREES = 10
BRANCHES = 2
DEPTH = 3
TREE_TOKENS = 1 + BRANCHES * DEPTH
TOKENS = TREES * TREE_TOKENS
LANES = 64
# Unlike documents differ in about 32 of 64 bits, those with a similarity of 0.8 in about 6.
ALIKE_BITS = 18
NODE_SIZE = 500
_random = np.random.default_rng(85)
_TOKEN_ORDERS = _random.integers(0, 1 << 63, (TOKENS, 2), dtype=np.uint64) | np.uint64(1)
_LANE_ORDERS = _random.integers(0, 1 << 32, (LANES, 2), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted set of shingle hashes of each text, and where each set starts."""
    words = split_words(texts, lower=True)
    found, at = shingles(word_hashes(words), words.first, SHINGLE_WORDS)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[at[:-1][at[:-1] < at[1:]]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[at]


def set_summaries(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_name (equal for equal sets), minwise tokens, a sketch, and a bit of each of its lanes."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            found, at = distinct_shingles(rows["text"])
            sizes, full = np.diff(at), np.diff(at) > 0
            heads = at[:-1][full]
            tokens, sketch = np.zeros((len(sizes), TOKENS), np.uint64), np.zeros((len(sizes), LANES), np.uint8)
            names = np.zeros((len(sizes), 2), np.uint64)
            if len(heads):
                for k in range(2):
                    names[full, k] = np.add.reduceat(mixed(found + np.uint64(k)), heads)
                for k, (a, b) in enumerate(_TOKEN_ORDERS):
                    tokens[full, k] = np.minimum.reduceat(found * a + b, heads)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(_LANE_ORDERS):
                    sketch[full, k] = mixed(np.minimum.reduceat(short * a + b, heads).astype(np.uint64)) & np.uint64(255)
            raw = lambda x: pa.array([row.tobytes() for row in x], pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * TOKENS, pa.int32()), pa.array(signed(tokens.ravel())))
            bits = pa.array(np.packbits(sketch & np.uint8(1), axis=1).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(sizes), raw(names), lists, raw(sketch), bits], ["doc_id", "n_shingles", "set_name", "tokens", "sketch", "bits"])

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, set_name binary, tokens array<long>, sketch binary, bits long")


def chosen_paths(sets: DataFrame, node_size: int = NODE_SIZE, alike: int = ALIKE_BITS) -> DataFrame:
    """Nodes of all trees that hold several documents, as rows (grp, id).

    Nodes of more than `node_size` documents are branched by BRANCHES further tokens, DEPTH
    times, if more than `node_size` of them differ from the node's first document in more than
    `alike` of their sketches' LANES bits. The others are groups of copies, which need no branching.
    Tree t has the tokens from t * TREE_TOKENS on: one for its first nodes, then BRANCHES for each level.
    """
    tokens = sets.select(F.col("doc_id").alias("id"), "tokens")
    first = F.explode(F.array([F.lit(t * TREE_TOKENS) for t in range(TREES)])).alias("tree")
    bits = sets.select(F.col("doc_id").alias("id"), "bits")
    rows = tokens.select("id", "tokens", first).select(F.xxhash64("tree", F.get("tokens", F.col("tree"))).alias("grp"), "id", "tree")
    nodes = None
    for level in range(DEPTH + 1):
        sizes = rows.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
        shared = cut_lineage(rows.join(sizes, "grp"))
        large = shared.where(F.col("size") > node_size)
        firsts = large.groupBy("grp").agg(F.min("id").alias("id")).join(bits.withColumnRenamed("bits", "first_bits"), "id").drop("id")
        count = 0 if level == DEPTH else firsts.count()
        if count:
            far = large.select("grp", "id").join(bits, "id").join(small_side(firsts, count), "grp").where(F.bit_count(F.col("bits").bitwiseXOR(F.col("first_bits"))) > alike)
            branching = cut_lineage(far.groupBy("grp").agg(F.count("*").alias("far")).where(F.col("far") > node_size).select("grp"))
            count = branching.count()
        if not count:
            kept = shared.select("grp", "id")
            return kept if nodes is None else nodes.unionByName(kept)
        branching = small_side(branching, count)
        kept = shared.join(branching, "grp", "left_anti").select("grp", "id")
        nodes = kept if nodes is None else nodes.unionByName(kept)
        further = F.explode(F.array([F.col("tree") + 1 + level * BRANCHES + k for k in range(BRANCHES)]))
        branches = large.join(branching, "grp").join(tokens, "id").withColumn("token", further)
        rows = branches.select(F.xxhash64("grp", "token", F.get("tokens", F.col("token"))).alias("grp"), "id", "tree")


def _parts(table: pa.Table, at: np.ndarray, linked) -> pa.RecordBatch:
    """For each group, ids and the smallest id of the part that `linked(first row, end)` connects each to."""
    ids = table["id"].to_numpy()
    roots = ids.copy()
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a > 1:
            part = local_roots(linked(a, b))
            least = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(least, part, ids[a:b])
            roots[a:b] = least[part]
    names = ["grp", "block", "part"]
    return pa.RecordBatch.from_arrays([*(table[n].combine_chunks() if table[n].num_chunks != 1 else table[n].chunk(0) for n in names), pa.array(ids), pa.array(roots)], [*names, "id", "root"])


def least_lanes(percent: int) -> int:
    """In how many lanes the sketches of a pair with a similarity of percent/100 agree, but for one pair in 100,000."""
    share, fewer = percent / 100, 0.0
    for k in range(LANES):
        fewer += comb(LANES, k) * share**k * (1 - share) ** (LANES - k)
        if fewer > 1e-5:
            return k
    return LANES


def compare_sketches(least: int):
    """Links documents whose sketches agree in at least `least` lanes."""

    def compare(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        lanes = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, LANES)

        def linked(a: int, b: int) -> np.ndarray:
            same = np.zeros((b - a, b - a), np.uint8)
            for lane in lanes[a:b].T:
                same += lane[:, None] == lane
            return same >= least

        return _parts(table, at, linked)

    return compare


def compare_sets(percent: int):
    """Links documents with 100 * intersection >= percent * union of their full shingle sets."""

    def compare(table: pa.Table, at: np.ndarray) -> pa.RecordBatch:
        def linked(a: int, b: int) -> np.ndarray:
            found, first = distinct_shingles(table["text"].slice(a, b - a))
            sizes = np.diff(first)
            if not len(found):
                return np.zeros((b - a, b - a), bool)
            owner = np.repeat(np.arange(b - a), sizes)
            order = np.argsort(found, kind="stable")
            found, owner = found[order], owner[order]
            new = np.concatenate([[True], found[1:] != found[:-1]])
            name = np.cumsum(new) - 1
            often = np.bincount(name)[name] > 1
            name, owner = np.unique(name[often], return_inverse=True)[1], owner[often]
            shared = np.zeros((b - a, b - a), np.float32)
            for low in range(0, int(name[-1]) + 1 if len(name) else 0, 4096):
                i, j = np.searchsorted(name, [low, low + 4096])
                has = np.zeros((b - a, 4096), np.float32)
                has[owner[i:j], name[i:j] - low] = 1
                shared += has @ has.T
            return (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes - shared))

        return _parts(table, at, linked)

    return compare


def near_duplicates(docs: DataFrame, percent: int = 85, node_size: int = NODE_SIZE) -> DataFrame:
    """Group documents that are linked by shingle sets with a Jaccard similarity of percent/100 or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id that a
    chain of links reaches, itself included) and kept (whether that is the document itself).
    Letters A-Z count as a-z. A text of fewer than five words is one shingle; a null, empty or
    blank text has none and is linked with nothing. Equal sets are one document in the search,
    so the number of exact copies does not matter. doc_id must be unique; other columns are
    not read. `percent` must be at least 80, which the number of trees is chosen for.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    ship_package(docs.sparkSession)
    sets = cut_lineage(set_summaries(docs))
    copies = sets.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("copy_of"))
    # Kept, as every level of every tree reads it.
    distinct = cut_lineage(sets.join(copies.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi"))
    nodes = chosen_paths(distinct, node_size).join(distinct.select(F.col("doc_id").alias("id"), "sketch"), "id")
    links = cut_lineage(link_groups(nodes, compare_sketches(least_lanes(percent)), node_size))
    likely = components(links)
    roots = likely.select("root").distinct().select(F.col("root").alias("id"), "root")
    members = likely.unionByName(roots).select(F.col("root").alias("grp"), "id")
    # Most documents resemble no other. While the members' ids fit into a broadcast, the other texts are not shuffled.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(small_side(members, members.count()), "id")
    # A long chain of similar documents is confirmed where its links were found, not as a whole.
    places = links.select(F.col("place").alias("grp"), "id").unionByName(links.select(F.col("place").alias("grp"), F.col("root").alias("id")).distinct())
    confirmed = components(link_groups(texts, compare_sets(percent), node_size, places))
    copies = copies.join(confirmed.select(F.col("id").alias("copy_of"), "root"), "copy_of", "left")
    found = sets.select("doc_id", "n_shingles", "set_name").join(copies, "set_name", "left")
    component = F.coalesce("root", "copy_of", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
