"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

A text is described by which hashed character n-grams occur in it. Labelled
texts give each n-gram a log-count ratio: how much likelier it is in a toxic
text than in a clean one. The ratios scale the features of a linear classifier,
so the few n-grams that tell the classes apart outweigh the many that do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.workers import slices, tidy

ORDERS = (4, 5)
#: Odd multipliers, one for each place in an n-gram and one for the whole.
PLACES = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 2**64)) for i in range(max(ORDERS))]
WHOLE = np.uint64(0xC2B2AE3D27D4EB4F)
#: The highest bits of a hash pick the bucket in which n-grams are first counted or sought.
BUCKETS, SHIFT = 1 << 22, np.uint64(42)


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the n-grams of a text, an array for each order.

    Letters are lower-cased and the text starts and ends with a space, so that
    short words have n-grams of their own.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    codes[(codes >= 9) & (codes <= 13)] = 32
    hashed = np.zeros(len(codes), np.uint64)
    for i in range(max(ORDERS)):
        if i >= len(codes):
            return
        hashed = hashed[: len(codes) - i] + codes[i:] * PLACES[i]
        if i + 1 in ORDERS:
            yield (hashed ^ (hashed >> np.uint64(29))) * WHOLE


def presence_contrast(toxic: np.ndarray, both: np.ndarray, share: float) -> np.ndarray:
    """Standard errors between the toxic texts that have a feature and those expected to."""
    expected = both * share
    return np.where(both >= 3, np.abs(toxic - expected) / np.sqrt(expected + 1), 0)


def fit_ratio_classifier(found: list[np.ndarray], labels: np.ndarray, least_contrast: float = 5,
                         penalty: float = 1e-4,
                         steps: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier on the distinct n-grams of each text.

    Ratios are smoothed by one text per class. N-grams whose presence in the
    classes could as well be chance take no part. Returns their sorted hashes,
    their weights, which contain the ratios, and the intercept.
    """
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()
    share = n_toxic / max(len(labels), 1)
    counts = np.zeros((2, BUCKETS), np.float32)
    for label, hashes in zip(labels, found):
        np.add.at(counts[int(label)], (hashes >> SHIFT).astype(np.int64), 1)
    likely = presence_contrast(counts[1], counts.sum(0), share) >= least_contrast / 2
    found = [h[likely[(h >> SHIFT).astype(np.int64)]] for h in found]
    rows = np.repeat(np.arange(len(found)), [len(h) for h in found])
    hashes, columns = np.unique(np.concatenate(found), return_inverse=True)
    both = np.bincount(columns, minlength=len(hashes))
    toxic = np.bincount(columns, weights=labels[rows], minlength=len(hashes))
    used = presence_contrast(toxic, both, share) >= least_contrast
    scale = (np.log((toxic + 1) / (n_toxic + 2)) - np.log((both - toxic + 1) / (n_clean + 2)))[used]
    keep, renamed = used[columns], np.cumsum(used) - 1
    rows, columns, hashes = rows[keep], renamed[columns[keep]], hashes[used]

    weight, speed = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1)
    weight[-1] = np.log((n_toxic + 1) / (n_clean + 1))
    squares = np.zeros_like(weight)
    for step in range(1, steps + 1):
        margin = weight[-1] + np.bincount(rows, weights=(weight[:-1] * scale)[columns],
                                          minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(len(labels), 1)
        slope = np.r_[np.bincount(columns, weights=error[rows], minlength=len(hashes)) * scale
                      + penalty * weight[:-1], error.sum()]
        speed = 0.9 * speed + 0.1 * slope
        squares = 0.99 * squares + 0.01 * slope**2
        weight -= 0.02 * (speed / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-8)
    return hashes, weight[:-1] * scale, float(weight[-1])


def train_toxicity(documents: DataFrame, labels: DataFrame, train_rows: int = 8000,
                   id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Train on at most ``train_rows`` labelled documents, chosen by a hash of the id.

    Returns the sorted hashes of the n-grams that tell the classes apart, their
    weights and the intercept. Labels other than 0 and 1 and null texts are
    left out. Without any labelled document there are no n-grams and every
    score is a half.
    """
    usable = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    sample = usable.orderBy(F.xxhash64("id"), "id", "label").limit(train_rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample is bounded by train_rows, so its ids always fit a broadcast.
    rows = texts.where("text is not null").join(F.broadcast(sample), "id")

    @tidy
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [np.unique(np.concatenate([np.zeros(0, np.uint64), *ngram_hashes(t)])).tobytes()
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.binary())], names=["label", "features"])

    @tidy
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, found = [], []
        for batch in batches:
            marks += batch.column("label").to_pylist()
            found += [np.frombuffer(f, np.uint64) for f in batch.column("features").to_pylist()]
        if marks:
            hashes, weights, intercept = fit_ratio_classifier(found, np.array(marks))
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashes.tobytes()]), pa.array([weights.tobytes()]), pa.array([intercept])],
                names=["hashes", "weights", "intercept"])

    described = rows.select("text", "label").mapInArrow(describe, "label double, features binary")
    fitted = described.repartition(1).mapInArrow(           # bounded by train_rows
        fit, "hashes binary, weights binary, intercept double").collect()
    if not fitted:
        return np.zeros(0, np.uint64), np.zeros(0), 0.0
    return np.frombuffer(fitted[0][0], np.uint64), np.frombuffer(fitted[0][1]), fitted[0][2]


class ToxicityScorer:
    """Scores texts with a trained model."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, intercept: float) -> None:
        self.hashes, self.weights, self.intercept = hashes, weights, intercept
        self.likely = np.zeros(BUCKETS, bool)
        self.likely[(hashes >> SHIFT).astype(np.int64)] = True

    def score(self, text: str) -> float:
        """Probability of the toxic label; an n-gram counts once however often it occurs."""
        found = [h[self.likely[(h >> SHIFT).astype(np.int64)]] for h in ngram_hashes(text)]
        present = np.isin(self.hashes, np.concatenate(found)) if found else []
        margin = self.intercept + float(self.weights[present].sum()) if len(self.hashes) else self.intercept
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float],
                   text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of every whole text to its row.

    A null text counts as empty and gets the score of an empty text. A column
    that already has the score's name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() != score_column.lower()]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept])

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(*shared.value)
        for batch in slices(batches, text_column):
            scores = [scorer.score(t or "")
                      for t in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*kept, score_column])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(score_column, DoubleType())]))


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the table that training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))
