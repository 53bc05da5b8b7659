"""Quality rules: repetition and length limits, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are counted: one from trusted
documents, one from the whole corpus. A document's score is the mean, over its
own n-grams, of ``log p(trusted) - log p(corpus)``, so long and short texts are
comparable. Every document is held against the same threshold; nothing is drawn
at random. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

BUCKETS = 1 << 14
TRUSTED_ROWS = 20_000
# N-grams per bucket that the corpus lends to the trusted side, so that words
# which few trusted documents could have count little.
LENT = 4
# In nats per n-gram.
THRESHOLD = -0.1


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, not once per element of a lambda in ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word of a text, in order."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _windows(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` neighbouring words, from an array column of word hashes."""
    if size == 1:
        return words
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(words, i + k) for k in range(1, size))))


def _grams(words: Column, order: int) -> Column:
    """Hashes of all runs of one to ``order`` neighbouring words."""
    return words if order == 1 else F.concat(*(_windows(words, size) for size in range(1, order + 1)))


def _covered_words(windows: Column) -> Column:
    """How many words lie in a three-word window whose hash occurs twice or more."""

    def starts(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        found = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_sort(F.transform(found, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        own = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda n, x: n + x)

    order = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        _with(_with(order, starts), covered)
    )


def log_ratios(
    docs: DataFrame, trusted: DataFrame, order: int = 2, buckets: int = BUCKETS, trusted_rows: int = TRUSTED_ROWS
) -> list[float]:
    """Per bucket, the log of its share among trusted n-grams over its share in ``docs``.

    The corpus side counts every document. The trusted side takes the documents
    whose ``doc_id`` is in ``trusted``, at most ``trusted_rows`` of them, chosen
    by hash. Its shares are mixed with those of the corpus. Without trusted
    documents all ratios are 0.
    """
    ids = (
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
        .withColumn("trusted", F.lit(1))
    )
    grams = (
        docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
        .join(F.broadcast(ids), "doc_id", "left")
        .select("trusted", F.explode(_grams(F.col("words"), order)).alias("gram"))
    )
    bucket = F.col("gram").bitwiseAND(F.lit(buckets - 1).cast("long")).cast("int")
    counts = {r[0]: (r[1], r[2]) for r in grams.groupBy(bucket).agg(F.count("*"), F.count("trusted")).collect()}
    total, of_trusted = (sum(c[k] for c in counts.values()) for k in (0, 1))
    lent = LENT * buckets
    ratio = lambda n, t: math.log((t * total / n + lent) / (of_trusted + lent)) if n else 0.0
    return [ratio(*counts.get(b, (0, 0))) for b in range(buckets)]


def judge(
    docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, order: int = 2, buckets: int = BUCKETS
) -> DataFrame:
    """``docs`` with counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with under 50 words or with over half its
    words in repeated three-word windows; it is kept if it passes them and its
    ``score`` over runs of one to ``order`` words reaches ``threshold``. Null and
    empty texts have no words, so they fail. Copies get equal verdicts. An empty
    table gives an empty result. ``buckets`` is a power of two. Windows are
    compared by 64-bit hash within one text. Own columns named like the added
    ones are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")
    docs = docs.drop(*added, "_found", "_verdict")
    ratios = log_ratios(docs, trusted, order, buckets)
    # The weights are one number per bucket, whatever the corpus size.
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    mask = F.lit(buckets - 1).cast("long")

    def found(words: Column) -> Column:
        total = F.aggregate(
            _grams(words, order), F.lit(0.0), lambda s, x: s + F.get(weights, x.bitwiseAND(mask).cast("int"))
        )
        n = F.size(words).cast("long")
        grams = sum((F.greatest(n - k, F.lit(0)) for k in range(1, order)), n)
        mean = F.when(n > 0, total / grams).otherwise(F.lit(0.0))
        return F.struct(
            n.alias("n_words"), _with(_windows(words, 3), _covered_words).alias("n_repeat_words"), mean.alias("score")
        )

    def verdict(x: Column) -> Column:
        failed = (x["n_words"] < 50) | (100 * x["n_repeat_words"] > 50 * x["n_words"])
        return F.struct(failed.alias("base_failed"), (~failed & (x["score"] >= threshold)).alias("kept"))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, WHITE_SPACE) != "")
    # Each step is one value made from the one before. So a filter on the verdict,
    # which Spark moves below these columns, still evaluates every step once.
    return (
        docs.withColumn("_found", _with(word_hashes(F.col("text")), found))
        .withColumn("_verdict", _with(F.col("_found"), verdict))
        .select(
            *docs.columns,
            "_found.n_words",
            F.length(_without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            "_found.n_repeat_words", "_verdict.base_failed", "_found.score", "_verdict.kept",
        )
    )
