"""Quality classifier: logistic regression over hashed word n-grams.

Words, numbers and single punctuation marks are hashed, alone and in adjacent
pairs, into a fixed number of buckets.  Follow-the-regularised-leader
(proximal) updates train one weight per bucket; a text's score is the sparse
dot product of its bucket frequencies with the weights, through the logistic
function.  Only the text is ever looked at.

Features are hashed in parallel; the learner itself is sequential, so it sees
a bounded sample of labelled rows (``max_train_rows``) and only their bucket
numbers.  The weights have a fixed size whatever the corpus, and every text
is scored whole in the task that reads it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import MIX_A, by_slices, mixed, sliced, text_bytes

BUCKET_BITS = 18
MAX_TRAIN_ROWS = 12_000
THRESHOLD = 0.3
_STUTTER = np.uint64(1)  # every pair of one word with itself shares a bucket
_POWERS = np.cumprod(np.full(64, 0x100000001B3, dtype=np.uint64))

_CLASS = np.full(256, 3, np.uint8)  # 0 white space, 1 letters, 2 digits, 3 other marks
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[ord("A"):ord("Z") + 1] = _CLASS[ord("a"):ord("z") + 1] = _CLASS[128:] = 1
_CLASS[ord("0"):ord("9") + 1] = 2


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and word pair, text after text, and how many each text has."""
    data, offsets = text_bytes(column)
    rows = len(offsets) - 1
    if not len(data):
        return np.empty(0, np.int64), np.zeros(rows, np.int64)
    kind = _CLASS[data]
    first = np.ones(len(data), bool)
    first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 3)
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    runs = np.flatnonzero(first)
    place = np.arange(len(data)) - np.repeat(runs, np.diff(np.append(runs, len(data))))
    hashed = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63], runs)
    words = kind[runs] != 0
    runs, hashed = runs[words], hashed[words]
    if not len(runs):
        return np.empty(0, np.int64), np.zeros(rows, np.int64)
    text = np.searchsorted(offsets, runs, side="right") - 1
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    single = (mixed(hashed) >> shift).astype(np.int64)
    left, right = hashed[pairs], hashed[pairs + 1]
    left = np.where((left == right) & (kind[runs[pairs]] != 3), _STUTTER, left * MIX_A + right)
    double = (mixed(left) >> shift).astype(np.int64)
    owner = np.concatenate([text, text[pairs]])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([single, double])[order], np.bincount(owner, minlength=rows)


class FollowTheRegularisedLeader:
    """Per-coordinate proximal updates for logistic loss with L1 and L2 penalties."""

    def __init__(self, buckets: int, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(buckets + 1)
        self.n = np.zeros(buckets + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        gradient = (_logistic(float(w @ values)) - label) * values
        n = self.n[at]
        sigma = (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.alpha
        self.z[at] += gradient - sigma * w
        self.n[at] = n + gradient ** 2


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _scaled(counts: np.ndarray, total: int) -> np.ndarray:
    """Bucket frequencies; their scale keeps steps alike for short and long texts."""
    return 8.0 * counts / total


def fit_rows(rows: list[tuple[np.ndarray, float]], epochs: int = 3) -> np.ndarray:
    """Weights of all buckets and, last, of the constant feature."""
    model = FollowTheRegularisedLeader(1 << BUCKET_BITS)
    examples = []
    for buckets, label in rows:
        at, counts = np.unique(buckets, return_counts=True)
        examples.append((np.append(at, 1 << BUCKET_BITS),
                         np.append(_scaled(counts, max(len(buckets), 1)), 1.0), label))
    for _ in range(epochs):
        for example in examples:
            model.update(*example)
    return model.weights().astype(np.float32)


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1; an empty text gets the constant feature's."""
    buckets, counts = ngram_buckets(column)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(text, weights=weights[buckets], minlength=len(counts))
    return _logistic(_scaled(total, np.maximum(counts, 1)) + weights[-1])


def train_quality(labelled: DataFrame, max_train_rows: int = MAX_TRAIN_ROWS) -> np.ndarray:
    """Fit on ``labelled`` (doc_id, text, label), on a hash sample of about ``max_train_rows``.

    Rows with a null label are left out.  With no labelled row every weight is
    zero, and every text scores one half.
    """
    labelled = labelled.where(F.col("label").isNotNull())
    total = labelled.count()
    share = min(1.0, max_train_rows / max(total, 1))
    order = F.xxhash64("doc_id")
    sample = (labelled.where(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000) + 1)
              .select("text", F.col("label").cast("double").alias("label"), order.alias("turn")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            buckets, counts = ngram_buckets(batch.column("text"))
            parts = np.split(buckets.astype(np.uint32), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("turn"), batch.column("label"),
                 pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["turn", "label", "buckets"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(b, np.uint32).astype(np.int64), y)
                for batch in batches
                for b, y in zip(batch.column("buckets").to_pylist(), batch.column("label").to_pylist())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([fit_rows(rows).tobytes()], pa.binary())], names=["weights"])

    found = (sample.mapInArrow(hashed, "turn long, label double, buckets binary")
             .repartition(1).sortWithinPartitions("turn", "label")
             .mapInArrow(learn, "weights binary").collect())
    if not found:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    return np.frombuffer(bytes(found[0]["weights"]), np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function from texts to scores; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(weights)

    def scored(text: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(score_texts(part, shared.value), pa.float64()), text)

    # Marked so that a filter on the score does not have it worked out twice.
    return F.arrow_udf(scored, "double").asNondeterministic()


def held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0):
    """True for the documents set aside to measure the classifier, by a hash of their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold


def learn_from(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the labelled documents that are not held out; a document labelled both ways is left out."""
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
             .where("label = _most").drop("_most"))
    training = docs.where(~held_out()).select("doc_id", "text").join(known, "doc_id")
    return train_quality(training)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, learning from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    weights = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(spark, weights)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
