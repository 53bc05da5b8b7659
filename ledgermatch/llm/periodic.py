"""Periodic runs: stretches of words that repeat with one period, at least twice over.

A run of period ``q`` that starts at word ``s`` and is ``length`` words long is
a pair of equal stretches: the ``length - q`` words from ``s`` and those from
``s + q``. The pair is maximal, as neither side can be extended by an equal
word, and its distance is at most its length. Turned round, every maximal pair
with such a distance is a whole run, so runs are read off without extending
anything.

Maximal pairs come from the LCP-interval tree of a suffix array, walked bottom-up.
An interval keeps the places of its shared words in text order, and each place
belongs to the class of the word left of it. Where two children meet, places of
different classes pair. Only nearest places are looked at: a place between two
others shows a smaller period, which has the same run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS = 12
# Texts are searched together up to this many words; a longer one alone.
WORDS_AT_ONCE = 1 << 16

RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of numbered words, and how many words neighbours in it share.

    Suffixes are sorted by their first 1, 2, 4, ... words. Each round only
    touches those that still equal another one.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    key, open_at = words[order], np.arange(n)
    rank = np.full(n + 1, -1, np.int64)
    levels, width = [], 1
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[open_at]] = np.maximum.accumulate(np.where(new, open_at, 0))
        open_at = open_at[~(new & np.r_[new[1:], True])]
        if not len(open_at):
            break
        levels.append((width, rank.astype(np.int32)))
        rows = order[open_at]
        key = rank[rows] * (n + 1) + rank[np.minimum(rows + width, n)] + 1
        by = np.argsort(key, kind="stable")
        order[open_at], key, width = rows[by], key[by], 2 * width
    shared = np.zeros(max(n - 1, 0), np.int64)
    near = np.arange(len(shared))
    if levels:
        near = np.flatnonzero(levels[0][1][order[:-1]] == levels[0][1][order[1:]])
    for width, rank in reversed(levels):
        a, b = order[near] + shared[near], order[near + 1] + shared[near]
        shared[near] += width * (rank[a] == rank[b])
    return order, shared


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``least`` words or more, in order.

    ``words`` are numbers, equal for equal words. A period is the smallest one
    of its run.
    """
    if not len(words):
        return []
    order, shared = suffixes(words)
    # A run shares its length less one period, which is half of it or more.
    shortest = max(1, (least + 1) // 2)
    left_class = np.r_[-1, words[:-1]].tolist()
    periods: dict[tuple[int, int], int] = {}

    def join(depth: int, a: list[int], b: list[int]) -> list[int]:
        few, many = (a, b) if len(a) < len(b) else (b, a)
        spots = [bisect(many, place) for place in few]
        for spot, place in zip(spots, few):
            for other in many[max(spot - 1, 0) : spot + 1]:
                start, gap = min(place, other), abs(place - other)
                if gap <= depth and gap + depth >= least and left_class[place] != left_class[other]:
                    run = (start, gap + depth)
                    periods[run] = min(gap, periods.get(run, gap))
        for spot, place in zip(reversed(spots), reversed(few)):
            many.insert(spot, place)
        return many

    # Stretches of the suffix array whose neighbours share enough words.
    near = np.r_[False, shared >= shortest, False]
    edges = np.flatnonzero(near[1:] != near[:-1]).reshape(-1, 2)
    for begin, end in edges.tolist():
        waiting: list[tuple[int, list[int]]] = []
        places = order[begin : end + 1].tolist()
        current = [places[0]]
        for depth, place in zip([*shared[begin:end].tolist(), 0], [*places[1:], None]):
            while waiting and waiting[-1][0] >= depth:
                current = join(waiting[-1][0], waiting.pop()[1], current)
            waiting.append((depth, current))
            current = [place]
    return sorted((start, length, period) for (start, length), period in periods.items())


def _collapse(texts: list[list[bytes]], least: int) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs of each text, and the text without its repeated periods."""
    words = [w for text in texts for w in [*text, None]]
    numbers, forms = pd.factorize(np.array(words, dtype=object))
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    # An end mark of its own after each text keeps matches inside it.
    numbers[ends] = len(forms) + np.arange(len(ends))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(numbers, least)
    owners = np.searchsorted(ends, [start for start, _, _ in found])
    repeated: dict[int, np.ndarray] = {}
    for owner, (start, length, period) in zip(owners.tolist(), found):
        start -= int(ends[owner]) - len(texts[owner])
        runs[owner].append((start, length, period))
        repeated.setdefault(owner, np.zeros(len(texts[owner]), bool))[start + period : start + length] = True
    left = [
        b" ".join([w for w, r in zip(text, repeated[i].tolist()) if not r] if i in repeated else text)
        for i, text in enumerate(texts)
    ]
    return runs, left


def _groups(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, so many texts at a time as reach :data:`WORDS_AT_ONCE`."""
    texts, size = [], 0
    for text in column:
        texts.append((text.as_py() or "").encode().split())
        size += len(texts[-1])
        if size >= WORDS_AT_ONCE:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, the ``runs`` of every row of ``docs`` and its ``text`` with one period left of each.

    Words are what stands between ASCII white space, numbered from 0. A run has
    ``least`` words or more and spans its ``period`` at least twice. Runs come
    by start, then period. A word goes if any run holds it after that run's first
    period; the others are joined by single spaces. Null and empty texts have no
    runs and an empty result, copies get equal results each, and an empty table
    gives none. Other columns are left out, and ``doc_id`` may be null or repeated.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, left = [], []
            for texts in _groups(batch.column("text")):
                more_runs, more_left = _collapse(texts, least)
                runs += more_runs
                left += more_left
            flat = np.array([run for of_text in runs for run in of_text], np.int64).reshape(-1, 3)
            fields = [pa.array(flat[:, i]) for i in range(3)]
            found = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum([len(x) for x in runs])].astype(np.int32)),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            )
            text = pa.array(left, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, text], ["doc_id", "runs", "text"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(search, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {RUNS}, text string")
