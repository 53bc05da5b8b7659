"""Toxic spans and document scores by a linear-chain conditional random field.

The field has two tags, plain and toxic. A word's own weight comes from its
form, its beginnings and its end; transition weights let neighbours support each
other. Forward and backward passes give each word's probability of being toxic.
The largest one is the document's score, and words over one half are its spans.

Labels are given for documents, not words. So words of toxic training documents
count as labelled toxic if their form or a beginning is all but missing in other
documents and is needed to explain why some toxic document is one.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE = 1 << 18
PER_LABEL = 1500
SEGMENT = 64
STEPS = 40
REMEMBERED = 600_000
WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """What a word's weight is made of."""
    word = word.lower()
    return [f"={word}", *(f"^{word[:n]}" for n in (4, 5, 6) if len(word) >= n), f"${word[-4:]}"]


def _slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode()) % TABLE for f in features(word)]


class Chains:
    """Word positions of many texts laid out step by step, so that a step of all texts is one slice."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        steps = int(lengths.max(initial=0))
        # How many texts are still going at each step.
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), "right")
        self.begin = np.r_[0, np.cumsum(self.active)].astype(np.int64)
        place = np.empty(len(lengths), np.int64)
        place[order] = np.arange(len(lengths))
        step = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.index = self.begin[step] + np.repeat(place, lengths)

    def marginals(self, weight: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of each move between tags."""
        odds = np.empty(len(weight))
        odds[self.index] = np.exp(np.clip(weight, -30, 30))
        a = np.exp(moves)
        ahead, back = np.empty(len(odds)), np.ones(len(odds))
        slices = [slice(b, b + n) for b, n in zip(self.begin, self.active)]
        for t, now in enumerate(slices):
            if t:
                p = ahead[slices[t - 1].start : slices[t - 1].start + self.active[t]]
                ratio = odds[now] * (a[0, 1] * (1 - p) + a[1, 1] * p) / (a[0, 0] * (1 - p) + a[1, 0] * p)
            else:
                ratio = odds[now]
            ahead[now] = ratio / (1 + ratio)
        expected = np.zeros((2, 2))
        for t in range(len(slices) - 1, 0, -1):
            now, n = slices[t], self.active[t]
            before = slice(slices[t - 1].start, slices[t - 1].start + n)
            toxic = odds[now] * back[now]
            p = ahead[before]
            both = np.stack([(1 - p) * a[0, 0], (1 - p) * a[0, 1] * toxic, p * a[1, 0], p * a[1, 1] * toxic])
            expected += (both / both.sum(axis=0)).sum(axis=1).reshape(2, 2)
            back[before] = (a[1, 0] + a[1, 1] * toxic) / (a[0, 0] + a[0, 1] * toxic)
        return (ahead * back / (ahead * back + 1 - ahead))[self.index], expected


def _toxic_features(texts: list[set[str]], labels: list[int]) -> set[str]:
    """The fewest features that explain the toxic texts and hardly occur in others.

    Each time the feature is taken that most toxic texts without one have. So
    words that merely stand in copies of a toxic text aren't taken.
    """
    parts = functools.cache(lambda w: [f for f in features(w) if f[0] != "$"])
    counts, left = {0: Counter(), 1: Counter()}, {}
    for i, (words, label) in enumerate(zip(texts, labels)):
        own = {f for w in words for f in parts(w)}
        counts[label].update(own)
        if label:
            left[i] = own
    share = 0.02 * max(1, len(labels) - len(left)) / max(1, len(left))
    open_texts = Counter({f: n for f, n in counts[1].items() if n >= 3 and counts[0][f] <= share * n})
    chosen = set()
    while open_texts:
        best, n = max(open_texts.items(), key=lambda x: (x[1], -len(x[0]), x[0]))
        if n < 3:
            break
        chosen.add(best)
        for i in [i for i, own in left.items() if best in own]:
            open_texts.subtract(f for f in left.pop(i) if f in open_texts)
        open_texts = +open_texts
    return chosen


class Tagger:
    """Trained weights: one for each feature slot, and the moves between tags."""

    def __init__(self, texts: list[str], labels: list[int]):
        self.weights, self.moves = np.zeros(TABLE, np.float32), np.zeros((2, 2))
        words = [WORD.findall(t) for t in texts]
        marks = _toxic_features([set(w) for w in words], labels)
        toxic = {w: any(f in marks for f in features(w)) for ws, y in zip(words, labels) if y for w in set(ws)}
        segments = [(ws[i : i + SEGMENT], y) for ws, y in zip(words, labels) for i in range(0, len(ws), SEGMENT)]
        if not segments:
            return
        tags = np.array([bool(y and toxic[w]) for ws, y in segments for w in ws])
        forms: dict[str, int] = {}
        form = np.array([forms.setdefault(w, len(forms)) for ws, _ in segments for w in ws])
        slots = [_slots(w) for w in forms]
        owner, slot = np.repeat(np.arange(len(slots)), list(map(len, slots))), np.concatenate(slots)
        chains = Chains(np.array([len(ws) for ws, _ in segments]))
        inside = np.ones(len(tags), bool)
        inside[np.cumsum([len(ws) for ws, _ in segments]) - 1] = False
        pair = np.flatnonzero(inside)
        seen = np.bincount(2 * tags[pair] + tags[pair + 1], minlength=4).reshape(2, 2)
        squares, move_squares = np.full(TABLE, 1e-6), np.full((2, 2), 1e-6)
        for _ in range(STEPS):
            own = np.bincount(owner, self.weights[slot], len(slots))
            chance, expected = chains.marginals(own[form], self.moves)
            by_form = np.bincount(form, tags - chance, len(slots))
            slope = np.bincount(slot, by_form[owner], TABLE) - 0.01 * self.weights
            squares += slope**2
            self.weights += (0.5 * slope / np.sqrt(squares)).astype(np.float32)
            slope = seen - expected - 0.01 * self.moves
            move_squares += slope**2
            self.moves += 0.2 * slope / np.sqrt(move_squares)


@functools.cache
def _known(key: int) -> dict[str, float]:
    return {}


def tag(texts: list[str], weights: np.ndarray, moves: np.ndarray) -> list[tuple[float, str]]:
    """Score and toxic spans (``start:end``, joined by commas) of each text; no words give 0."""
    known = _known(zlib.crc32(weights.tobytes()))
    words = [WORD.findall(t) for t in texts]
    needed = set().union(*words)
    new = needed.difference(known)
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = needed
    known.update((w, float(weights[_slots(w)].sum())) for w in new)
    lengths = np.array([len(ws) for ws in words], np.int64)
    weight = np.fromiter((known[w] for ws in words for w in ws), np.float64, int(lengths.sum()))
    chance, _ = Chains(lengths).marginals(weight, moves)
    out, end = [], 0
    for text, n in zip(texts, lengths):
        own, end = chance[end : end + n], end + n
        score = float(own.max(initial=0.0))
        spans = ""
        if score > 0.5:
            spans = ",".join(f"{m.start()}:{m.end()}" for m, p in zip(WORD.finditer(text), own) if p > 0.5)
        out.append((score, spans))
    return out


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Tagger:
    """Fit a tagger on at most ``per_label`` documents of each label, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic``. Without any, every score is one half or less.
    """
    chosen = [
        labels.where(F.col("toxic") == y).select("doc_id", "toxic").dropna().distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for y in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    sample = rows.dropna().dropDuplicates().toPandas().sort_values(["text", "toxic"])
    return Tagger(sample["text"].tolist(), sample["toxic"].astype(int).tolist())


def score(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and toxic ``spans`` of every row; null texts count as empty."""
    weights, moves = tagger.weights, tagger.moves

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            result = pd.DataFrame(tag(rows["text"].fillna("").tolist(), weights, moves), columns=["score", "spans"])
            yield result.assign(doc_id=rows["doc_id"].to_numpy())

    # As text, since a null among numbers would make them all floating.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, score double, spans string"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
