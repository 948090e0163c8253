"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learning gives every coordinate its own rate, and its L1 term leaves uninformative
coordinates at exactly zero, so the fitted weights are a short list that is cheap to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.words import PUNCTUATION, grams, mix, words

BITS = 20
SKIP = np.uint64(0x5851F42D4C957F2D)


def features(column) -> Iterator[np.ndarray]:
    """Coordinates of each row's words, word pairs and pairs with one word skipped, each once."""
    for part in words(column, lower=True, gaps=PUNCTUATION):
        edges = part.edges
        for a, b in zip(edges[:-1], edges[1:]):
            own = part.hash[a:b]
            found = np.concatenate([own, grams(own, 2), mix(own[:-2] * SKIP + own[2:])]) >> np.uint64(64 - BITS)
            found = np.sort(found.astype(np.int64))
            yield found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


@dataclass
class FollowTheLeader:
    """FTRL-proximal logistic regression over binary features.

    ``toxic_share`` weighs the labels so that either kind counts for half of all examples.
    """

    toxic_share: float = 0.5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 15.0
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, 1 << BITS)  # the last coordinate is the intercept
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        slope *= 0.5 / (self.toxic_share if label else 1 - self.toxic_share)
        before = self.n[at]
        self.n[at] = before + slope * slope
        self.z[at] += slope - (np.sqrt(self.n[at]) - np.sqrt(before)) / self.alpha * w


def train(examples: DataFrame, shard_rows: int = 10_000, passes: int = 4) -> np.ndarray:
    """Weights learned from ``examples(doc_id, text, label)``, label 0 or 1.

    Every ``shard_rows`` examples fit a model of their own, and the weights are the mean of the models.  A
    shard goes ``passes`` times through its examples in the order of a hash of their ids, so the result
    doesn't depend on partitions.  Rows with another label or none are left out; without any row all weights are 0.
    """
    rows = examples.where("label in (0, 1)").select(F.xxhash64("doc_id", "text").alias("turn"), "text", F.col("label").cast("int"))
    total, toxic = rows.agg(F.count("*"), F.sum("label")).first()
    shards = -(-total // shard_rows)
    share = min(max((toxic or 0) / max(total, 1), 0.01), 0.99)

    def fit(table):
        table = table.take(pa.array(np.argsort(table["turn"].to_numpy(), kind="stable")))
        found = list(zip(features(table["text"]), table["label"].to_pylist()))
        model = FollowTheLeader(share)
        for _ in range(passes):
            for at, label in found:
                model.learn(at, label)
        used = np.flatnonzero(model.n)
        weights = model.weights(used)
        return pa.table({"at": used[weights != 0], "weight": weights[weights != 0]})

    out = np.zeros((1 << BITS) + 1, np.float32)
    if shards:
        models = rows.withColumn("shard", F.pmod("turn", F.lit(shards))).groupBy("shard").applyInArrow(fit, "at long, weight double")
        table = models.groupBy("at").agg((F.sum("weight") / shards).alias("weight")).toArrow()
        out[table["at"].to_numpy()] = table["weight"].to_numpy()
    return out


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, train_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``train_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` without its text, plus score (0 to 1) and predicted (1 if the score is 0.5 or more).

    Whole texts are scored; an empty or null one gets the score of the intercept alone.
    """
    documents = documents.drop("score", "predicted")
    used = np.flatnonzero(weights)
    model = documents.sparkSession.sparkContext.broadcast((used, weights[used]))
    rest = [c for c in documents.columns if c != "text"]

    def score(batches):
        used, kept = model.value
        weights = np.zeros((1 << BITS) + 1, np.float32)
        weights[used] = kept
        for batch in batches:
            sums = np.array([weights[x].sum(dtype=np.float64) for x in features(batch.column(len(rest)))])
            scores = 1 / (1 + np.exp(-(sums + weights[-1])))
            added = [pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*rest, "score", "predicted"])

    rows = documents.select(*rest, F.col("text"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.drop("text").dtypes)
    return rows.mapInArrow(score, f"{schema}, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
