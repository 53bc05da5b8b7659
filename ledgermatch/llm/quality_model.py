"""A quality classifier: logistic regression over hashed words and word pairs.

Weights are learned online by follow-the-regularised-leader updates (McMahan and
others, "Ad click prediction: a view from the trenches", 2013). Each feature has
its own learning rate, and weights of features that say little stay exactly 0.
A bounded number of labelled documents is dealt into shards. Each shard learns from
its rows one by one, and the shards' weights are averaged, so no task and no driver
holds more than a batch of texts at once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 20
TRAINING_ROWS = 20_000
SHARD_ROWS = 4_000
# Learning rate, its smoothing, and the pulls towards few and towards small weights.
ALPHA, BETA, FEW, SMALL = 1.0, 0.1, 0.01, 0.001
WORD = re.compile(r"\w+|[^\w\s]+")
REMEMBERED = 500_000
# Odd 64-bit multipliers that spread hashes over the table.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
AGAIN = np.uint64(1)

_known: dict[str, int] = {}


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's hashed words and word pairs, as a vector of length one.

    Signs between words count as words. A word that stood there one or two words
    before is written as one mark, so that repetition looks alike in all words.
    Slot 0 is always 1 besides: it holds what is true of any text, an empty one too.
    """
    if len(_known) > REMEMBERED:
        _known.clear()
    words = WORD.findall(text)
    hashes = np.array([_known.get(w) or _known.setdefault(w, zlib.crc32(w.encode()) + 2) for w in words], np.uint64)
    again = np.zeros(len(hashes), bool)
    for back in (1, 2):
        again[back:] |= hashes[back:] == hashes[:-back]
    hashes = np.where(again, AGAIN, hashes)
    grams = np.r_[hashes * SPREAD[0], (hashes[:-1] * SPREAD[0] + hashes[1:]) * SPREAD[1]]
    slots, counts = np.unique((grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64), return_counts=True)
    return np.r_[0, slots + 1], np.r_[1.0, counts / max(1.0, np.sqrt(np.square(counts).sum()))]


class Learner:
    """The state of follow-the-regularised-leader updates."""

    def __init__(self) -> None:
        self.pull, self.squares = np.zeros((2, (1 << TABLE_BITS) + 1))

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[slots]
        rate = (BETA + np.sqrt(self.squares[slots])) / ALPHA + SMALL
        return -np.sign(pull) * np.maximum(np.abs(pull) - FEW, 0) / rate

    def learn(self, text: str, label: int) -> None:
        slots, values = features(text)
        weights = self.weights(slots)
        slope = (chance(weights @ values) - label) * values
        squares = self.squares[slots]
        grown = squares + slope**2
        self.pull[slots] += slope - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * weights
        self.squares[slots] = grown


def chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, shard_rows: int = SHARD_ROWS
) -> np.ndarray:
    """One weight per slot, learned from the documents that ``labels`` has.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; rows with a
    null in either teach nothing. At most ``training_rows`` labels are used, chosen by
    a hash of their ids. Each document is learned from once, about ``shard_rows`` of
    them to a shard, in an order that their ids fix. Without any, all weights are 0.
    """
    order = F.xxhash64("doc_id")
    labels = labels.select("doc_id", "quality").dropna().orderBy(order, "doc_id", "quality").limit(training_rows)
    shards = labels.count() // shard_rows + 1

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = Learner()
        for rows in batches:
            for text, label in zip(rows["text"].fillna(""), rows["quality"]):
                learner.learn(text, label)
        weights = learner.weights(slice(None))
        slots = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": slots, "weight": weights[slots]})

    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select(
        F.pmod(order, F.lit(shards)).alias("shard"), order.alias("place"), "doc_id", "text", "quality"
    )
    rows = rows.repartition("shard").sortWithinPartitions("shard", "place", "doc_id", "text", "quality")
    learned = rows.groupBy("shard").applyInPandas(learn, "slot long, weight double")
    # One row per slot of the table at most.
    found = learned.groupBy("slot").agg(F.sum("weight") / shards).toPandas().to_numpy()
    weights = np.zeros((1 << TABLE_BITS) + 1, np.float32)
    weights[found[:, 0].astype(np.int64)] = found[:, 1]
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the chance from 0 to 1 that a document is good, of every row.

    Null texts count as empty, and all empty texts score alike. Copies score alike,
    an empty table gives an empty result, and ``doc_id`` may be null or repeated.
    """
    used = np.flatnonzero(weights)
    sparse = used, weights[used]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << TABLE_BITS) + 1)
        table[sparse[0]] = sparse[1]
        for batch in batches:
            found = (features(text.as_py() or "") for text in batch.column("text"))
            scores = pa.array([chance(table[slots] @ values) for slots, values in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")
