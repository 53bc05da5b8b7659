"""Periodic runs against a plain search over all periods, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from ledgermatch.llm.periodic import find_runs, periodic_runs


def plain_runs(words, least=12):
    """Every period in turn: stretches of words that equal those one period on."""
    found = {}
    for period in range(1, len(words)):
        start = 0
        for i in range(len(words)):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            length = i - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("kinds", [1, 2, 3, 6])
def test_runs_equal_a_plain_search(kinds):
    draw = random.Random(kinds)
    for _ in range(250):
        words = [draw.randrange(kinds) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.5:
            first = draw.randrange(len(words))
            period = 1 + (len(words) - first) // draw.randint(2, 8)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        least = draw.choice([2, 5, 12])
        assert find_runs(np.array(words, np.int64), least) == plain_runs(words, least)


def test_table_of_odd_texts(spark):
    line = "one two three four five six seven"
    texts = [
        None, "", " \n\t ", "a " * 11, "a " * 12, "\n".join([line] * 3), "\n".join([line] * 3),
        f"begin\x0b{line}  {line} end", "é x y z " * 6, "word " * 70_000,
    ]
    rows = [(None if i == 3 else i % 9 + (1 << 60), t, 0) for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert found.columns == ["doc_id", "runs", "text"]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        return runs, " ".join(w for i, w in enumerate(words) if i not in gone)

    want = [(i, *plain(t)) for i, t, _ in rows]
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in found.collect()], key=str) == sorted(want, key=str)
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
