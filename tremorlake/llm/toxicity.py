"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram that a text contains counts once, scaled by how much more often toxic texts
have it than clean ones. A logistic regression on these features gives the score. It is
fitted on a bounded sample of labelled texts and applied to whole texts in Spark tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.words import lower_bytes, text_bytes, text_chunks
from tremorlake.session import ship_package

SIZES = (3, 4, 5, 6, 7, 8)
BITS = 20
FOLDS = 5
#: Labelled texts per class that the model is fitted on, at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000
#: N-grams count, for either class, if their log-count ratio is this many standard errors from zero.
LEAST_ERRORS = 3


class Model(NamedTuple):
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic. Only n-grams with a weight are gathered."""
        grams, at = ngrams(texts)
        total = np.full(len(texts), self.intercept)
        found = [(np.flatnonzero(self.weights[g]), g, n) for n, g in grams]
        start = np.concatenate([k for k, _, _ in found])
        gram = np.concatenate([g[k] for k, g, _ in found]).astype(np.int64)
        end = start + np.concatenate([np.full(len(k), n) for k, _, n in found])
        text = np.searchsorted(at, start, "right") - 1
        inside = end <= at[text + 1]
        text, gram = np.divmod(np.unique((text[inside] << BITS) + gram[inside]), 1 << BITS)
        np.add.at(total, text, self.weights[gram])
        return probability(total)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def ngrams(texts: pa.Array) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """Hashed byte n-grams by size, for all texts in a row, and where each text starts; A-Z count as a-z."""
    data, at = text_bytes(texts)
    codes = lower_bytes(data).astype(np.uint32)
    grams, by_size = codes + np.uint32(77), []
    for n in range(2, max(SIZES) + 1):
        grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :] * np.uint32(0xC2B2AE35)
        if n in SIZES:
            by_size.append((n, (grams ^ (grams >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - BITS)))
    return by_size, at


def ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed n-grams of each whole text."""
    grams, at = ngrams(texts)
    return [np.unique(np.concatenate([g[a : max(a, b - n + 1)] for n, g in grams])) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def fit(texts: pa.Table, toxic: np.ndarray, steps: int = 60, ridge: float = 10.0) -> Model:
    """Fit the weights; both classes weigh the same. With one class missing, all scores are that of the other.

    The texts are gone through twice, so that only n-grams that tell the classes apart are kept in memory.
    """
    n_toxic, n_clean, size = toxic.sum(), (~toxic).sum(), 1 << BITS
    if not n_toxic or not n_clean:
        return Model(np.zeros(size, np.float32), 5.0 if n_toxic else -5.0)
    features = lambda: (f for chunk in text_chunks(texts.to_batches()) for f in ngram_features(chunk["text"]))
    counts = np.zeros((2, size))
    for found, kind in zip(features(), toxic.astype(int)):
        counts[kind, found] += 1
    ratio = np.log((counts[1] + 1) / (n_toxic + 2)) - np.log((counts[0] + 1) / (n_clean + 2))
    spread = np.sqrt((1 / (counts + 1)).sum(axis=0))
    # N-grams of hardly any texts tell nothing.
    ratio[(counts.sum(axis=0) < min(5, n_toxic)) | (np.abs(ratio) < LEAST_ERRORS * spread)] = 0
    used = [f[ratio[f] != 0] for f in features()]
    row = np.repeat(np.arange(len(used)), [len(f) for f in used])
    kept, column = np.unique(np.concatenate(used), return_inverse=True)
    value = ratio[kept][column]
    share = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    weights, mean, square, intercept = np.zeros(len(kept)), np.zeros(len(kept)), np.zeros(len(kept)), 0.0
    for step in range(1, steps + 1):
        error = (probability(np.bincount(row, weights[column] * value, len(used)) + intercept) - toxic) * share
        slope = np.bincount(column, error[row] * value, len(kept)) + ridge * weights / len(used)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        intercept -= 0.1 * error.sum()
    final = np.zeros(size, np.float32)
    final[kept] = weights * ratio[kept]
    return Model(final, float(intercept))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents outside the held-out fold.

    `labels` has doc_id and toxic (0 or 1; other values and nulls are unlabelled). At most
    TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean texts are used, chosen by a hash of doc_id, so
    what the driver holds does not grow with the tables.
    """
    usable = labels.where((F.crc32(F.col("doc_id").cast("string")) % FOLDS != 0) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    pick = lambda value, n: usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = pick(1, TOXIC_SAMPLE).unionByName(pick(0, CLEAN_SAMPLE))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    return fit(rows, rows["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on, else 0).

    held_out marks the fold that labels are never learnt from. A null text counts as empty; an
    empty text gets the score of a text without known n-grams. Only the text enters a score.
    """
    model = _shared_model(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            scores = model.value.scores(rows["text"])
            held = [i is not None and zlib.crc32(str(i).encode()) % FOLDS == 0 for i in rows["doc_id"].to_pylist()]
            columns = [rows["doc_id"], pa.array(held, pa.bool_()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores below 0.5."""
    model = _shared_model(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches):
            yield rows.filter(pa.array(model.value.scores(rows["text"]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def _shared_model(docs: DataFrame, labels: DataFrame):
    ship_package(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(train(docs, labels))
