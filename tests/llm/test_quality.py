"""Quality rules against a plain count over small texts."""

from __future__ import annotations

import random
import re

from ledgermatch.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

PROSE = " ".join(f"word{i % 37}x{i % 11}" for i in range(80))
TEXTS = {
    1: PROSE,
    2: PROSE + "\n" + PROSE,
    3: "again and again " * 30,
    4: None,
    5: "",
    6: " \t\n ",
    7: "one line\none line\n\n\nother | line # $\none line",
    8: PROSE.replace(" ", " ", 3),
    9: "é" * 3 + " \x0b b\rc",
    10: " ".join(f"{i}|%$" for i in range(90)),
}


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def judged(spark, rows, trusted):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    return quality.judge(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long"), buckets=256)


def test_counts_equal_a_plain_count(spark):
    got = {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in judged(spark, [(i, t, "clash") for i, t in TEXTS.items()], [1]).collect()
    }
    assert got == {i: plain_counts(t) for i, t in TEXTS.items()}


def test_unlike_trusted_text_is_dropped_and_copies_agree(spark):
    rows = [(i, PROSE, None) for i in range(20)] + [(99, TEXTS[10], None), (99, TEXTS[10], None), (None, PROSE, None)]
    result = judged(spark, rows, range(10))
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in result.where("kept").collect()) == [
        *((False, i) for i in range(20)), (True, 0)
    ]
    assert [r.kept for r in result.where("doc_id = 99").collect()] == [False, False]


def test_no_trusted_text_and_no_rows(spark):
    assert judged(spark, [(1, PROSE, None)], []).first().score == 0
    assert judged(spark, [], [1]).count() == 0


def test_shuffled_words_score_lower(spark):
    words = PROSE.split()
    shuffled = random.Random(3).sample(words, len(words))
    rows = [(i, PROSE, None) for i in range(20)] + [(99, " ".join(shuffled), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    score = {r.doc_id: r.score for r in quality.judge(docs, docs.where("doc_id < 10").select("doc_id")).collect()}
    assert score[99] < score[0]
