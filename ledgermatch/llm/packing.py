"""Packing of documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. Then its
shortest piece gives way to two unpacked pieces, if two fill the widened gap
more tightly. Only the number of pieces of each length matters for that, and
there are at most as many lengths as a sequence has tokens. So the plan is made
once from those counts, each step repeated for as many sequences as the counts
allow, and the pieces then look up their places in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.staging import TaskCounter, number_within
from ledgermatch.llm.tokens import encoder, text_blocks
from ledgermatch.sources.staging import stage


def _longest(lengths: list[int], most: int) -> int:
    """Index after the last of the sorted ``lengths`` that is at most ``most``."""
    return bisect_right(lengths, most)


def _two_for(gap: int, more_than: int, left: Counter, lengths: list[int]) -> tuple[int, int] | None:
    """Two unpacked lengths that fill ``gap`` best and better than ``more_than`` does."""
    best, low, high = None, 0, _longest(lengths, gap) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > gap or (low == high and left[a] < 2) or not left[b]:
            high -= 1
        elif not left[a]:
            low += 1
        else:
            if a + b > more_than:
                best, more_than = (b, a), a + b
            low += 1
    return best


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each), which use up ``counts`` exactly."""
    left, plan = Counter({k: n for k, n in counts.items() if n}), []
    lengths = sorted(left)
    while lengths:
        filled, gap = [], capacity
        while k := _longest(lengths, gap):
            # Used-up lengths of this sequence are passed over.
            while k and not left[lengths[k - 1]]:
                k -= 1
            if not k:
                break
            size = lengths[k - 1]
            take = min(left[size], gap // size)
            filled += [size] * take
            left[size] -= take
            gap -= size * take
        if gap and (two := _two_for(gap + filled[-1], filled[-1], left, lengths)):
            left[filled.pop()] += 1
            left.subtract(two)
            filled += two
        uses = Counter(filled)
        repeats = 1 + min(left[size] // n for size, n in uses.items())
        for size, n in uses.items():
            left[size] -= n * (repeats - 1)
        plan.append((repeats, filled))
        lengths = [size for size in lengths if left[size]]
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length, columns (first piece number, first sequence, offset), by piece number."""
    places: dict[int, list] = {}
    used, sequence = Counter(), 0
    for repeats, lengths in plan:
        offset = 0
        for size in lengths:
            places.setdefault(size, []).append((used[size], sequence, offset))
            used[size] += repeats
            offset += size
        sequence += repeats
    return {size: np.array(rows, np.int64).T for size, rows in places.items()}


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every ``text``, end it with ``end_id`` and place it in sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut: all their pieces are full but
    the first, which may be shorter. Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``. Null and empty texts are a piece of one token; repeated rows are
    packed each; an empty table gives an empty result.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, counter = np.array([end_id], "<u4").tobytes(), TaskCounter("length")
        for batch in batches:
            texts, ids = batch["text"].fillna("").tolist(), batch["doc_id"].tolist()
            for i, j in text_blocks(texts):
                rows = []
                for doc_id, coded in zip(ids[i:j], encoder(tokenizer, True).encode(texts[i:j])):
                    coded += end
                    n, at, piece = len(coded) // 4, 0, 0
                    while at < n:
                        stop = at + ((n - 1) % capacity + 1 if at == 0 else capacity)
                        rows.append((doc_id, piece, at, stop - at, zlib.crc32(coded[4 * at : 4 * stop])))
                        at, piece = stop, piece + 1
                yield counter.add(pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]))

    # Ids go as text, since a null among numbers would make them all floating.
    columns = "doc_id string, piece int, start long, length long, ids_crc32 long"
    docs = docs.select(F.col("doc_id").cast("string"), "text")
    pieces = stage(docs.mapInPandas(cut, columns + ", task int, seen long"), "pieces")
    # At most one row for each length up to the capacity.
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            for size, at in rows.groupby("length").indices.items():
                number = rows["number"].to_numpy()[at]
                first, begin, where = places[size]
                k = np.searchsorted(first, number, "right") - 1
                sequence[at], offset[at] = begin[k] + number - first[k], where[k]
            yield rows.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    numbered = number_within(pieces, "length", "number")
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    placed = numbered.mapInPandas(place, columns + ", sequence_id long, offset long")
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))
