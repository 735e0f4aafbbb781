"""MinHash fingerprints of texts, and near copies found by their bands.

A fingerprint keeps, for each of many universal hash permutations, the least value among a
text's shingles. The share of equal values estimates the Jaccard similarity of two texts'
shingle sets. A shingle ends at each word and holds up to five words, so short texts have
shingles too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.groups import components, link_groups
from tremorlake.llm.near_duplicates import NODE_SIZE, compare_sets
from tremorlake.llm.words import mixed, range_hashes, split_words, text_chunks, word_hashes
from tremorlake.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND_ROWS = 5
_random = np.random.default_rng(128)
_FACTORS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)


def ending_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of the up to five words that end with it; and where each text's begin."""
    words = split_words(texts, lower=True)
    names, ends = word_hashes(words), np.arange(1, len(words.starts) + 1)
    opens = np.repeat(words.first[:-1], np.diff(words.first))
    return range_hashes(names, np.maximum(ends - SHINGLE_WORDS, opens), ends), words.first


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of PERMUTATIONS bytes for each text; texts without words share one row."""
    found, first = ending_shingles(texts)
    out = np.zeros((len(texts), PERMUTATIONS), np.uint8)
    full = first[1:] > first[:-1]
    if full.any():
        heads, short = first[:-1][full], (found >> np.uint64(32)).astype(np.uint32)
        for k in range(PERMUTATIONS):
            least = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], heads)
            out[full, k] = mixed(least.astype(np.uint64)) & np.uint64(0xFF)
    return out


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column in `columns` by its fingerprint, under the name given for it.

    Fingerprints are hexadecimal strings. Equal texts have equal ones; a null text counts as
    empty. All other columns and all rows stay as they are.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` string" for name in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches, next(iter(columns))):
            made = [pa.array([row.tobytes().hex() for row in signatures(rows[c])], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(rows[f.name] for f in kept), *made], [*(f.name for f in kept), *columns.values()])

    return df.mapInArrow(run, schema)


def likeness(one: str, other: str):
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two columns of fingerprints."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(-1, PERMUTATIONS) for x in (a, b)]
        # Of unequal values, one in 256 looks equal in a byte.
        return pd.Series(np.maximum(0, ((rows[0] == rows[1]).mean(axis=1) - 1 / 256) * 256 / 255))

    return compare(one, other)


def similar_texts(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Classes of near copies: doc_id and class_id, the smallest doc_id that links of percent/100 or more reach.

    Texts whose fingerprints agree in a whole band are candidates. They are grouped through
    the smallest doc_id of each band, so a group of copies makes one row per member and band,
    and then verified on their full shingle sets. Documents without a near copy, and those
    without words, are classes of their own.
    """
    prints = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), {"text": "fingerprint"}))
    width = 2 * BAND_ROWS
    band = lambda k: F.xxhash64(k, F.substring("fingerprint", k * width + 1, F.lit(width)))
    with_words = prints.where(F.col("fingerprint") != "00" * PERMUTATIONS)
    banded = with_words.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_ROWS - 1)), band)).alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("root"), F.count("*").alias("n")).where("n > 1")
    likely = components(banded.join(heads, "band").select(F.col("doc_id").alias("id"), "root"))
    members = likely.unionByName(likely.select(F.col("root").alias("id"), "root").distinct())
    texts = members.select("id", F.col("root").alias("grp")).join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
    # A long chain of similar texts is verified band by band.
    bands = banded.select(F.col("band").alias("grp"), F.col("doc_id").alias("id"))
    classes = components(link_groups(texts, compare_sets(percent), NODE_SIZE, bands)).withColumnRenamed("id", "doc_id")
    return prints.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
