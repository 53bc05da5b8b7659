"""The quality classifier and the whitening of vectors, on made-up texts and vectors."""

from __future__ import annotations

import random

import numpy as np
from ledgermatch.llm import quality_model
from ledgermatch.llm.whitening import BLOCK_ROWS, whiten

PLAIN = "river stone window garden letter morning paper bridge summer quiet harbour lantern".split()


def made_up_text(draw, good):
    words = [draw.choice(PLAIN) for _ in range(draw.randint(20, 60))]
    return " ".join(words if good else [w + draw.choice(["$$$", "###", " |"]) for w in words])


def test_classifier_tells_held_out_texts_apart(spark):
    draw = random.Random(3)
    rows = [(i + (1 << 60), made_up_text(draw, i % 3 > 0), i % 3 > 0) for i in range(240)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame(
        [(i, int(y)) for i, _, y in rows[:160]] + [(None, 1), (rows[0][0], None), (7, 0)], "doc_id long, quality int"
    )
    # Several shards are averaged, and equal input gives equal weights.
    weights = quality_model.train(docs, labels, shard_rows=60)
    assert np.array_equal(weights, quality_model.train(docs.repartition(5), labels, shard_rows=60))
    scores = {r.doc_id: r.score for r in quality_model.score(docs, weights).collect()}
    held_out = rows[160:]
    assert min(scores[i] for i, _, y in held_out if y) > max(scores[i] for i, _, y in held_out if not y)


def test_classifier_on_odd_tables(spark):
    schema = "doc_id long, text string"
    odd = spark.createDataFrame([(None, "a b"), (1, None), (1, ""), (2, "word " * 300_000), (2, "word " * 300_000)], schema)
    none = spark.createDataFrame([], "doc_id long, quality int")
    weights = quality_model.train(odd, none)
    assert not weights.any() and [r.score for r in quality_model.score(odd, weights).collect()] == [0.5] * 5
    weights = quality_model.train(odd, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    found = sorted(map(tuple, quality_model.score(odd, weights).where("doc_id is not null").collect()))
    assert found[0] == found[1] and found[2] == found[3] and found[3][1] < found[0][1] <= 1
    assert quality_model.score(odd.limit(0), weights).count() == 0


def test_updates_follow_the_published_rule():
    """One slot's weight after two examples, worked out step by step."""
    learner = quality_model.Learner()
    pull = squares = weight = 0.0
    for label in (1, 0):
        slope = 1 / (1 + np.exp(-weight)) - label
        pull += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / quality_model.ALPHA * weight
        squares += slope**2
        rate = (quality_model.BETA + np.sqrt(squares)) / quality_model.ALPHA + quality_model.SMALL
        weight = 0.0 if abs(pull) <= quality_model.FEW else -(pull - np.sign(pull) * quality_model.FEW) / rate
        learner.learn("", label)
        assert np.isclose(learner.weights(np.array([0]))[0], weight)


def test_whitening_equals_a_local_one(spark):
    draw = np.random.default_rng(4)
    size = BLOCK_ROWS + 300
    values = draw.standard_normal((size, 5)) * [9, 5, 3, 2, 1] @ draw.standard_normal((5, 5)) + 1000
    values[1] = values[0]
    rows = [(i, v.tolist(), "kept", "x") for i, v in enumerate(values)]
    odd = [None, [], [1.0], [float("nan")] * 5, [1.0, None, 1.0, 1.0, 1.0], [float("inf")] * 5]
    schema = "vec_id long, embedding array<double>, note string, whitened string"
    found = whiten(spark.createDataFrame(rows + [(9, v, "odd", "x") for v in odd], schema), 3)
    assert found.columns == ["vec_id", "note", "component", "whitened", "explained", "n", "identity_error"]
    got = found.orderBy("vec_id", "component").toPandas()
    centred = values - values.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / size)
    want = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :3]
    whitened = got["whitened"].to_numpy().reshape(size, 3)
    assert np.allclose(whitened * np.sign((whitened * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got["explained"][:3], variances[::-1][:3] / variances.sum())
    assert set(got["n"]) == {size} and set(got["note"]) == {"kept"} and got["identity_error"].max() < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema), 2).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0]), (2, [3.0, 6.0])], schema), 2)
    assert sorted(r.component for r in line.collect()) == [1, 1, 1]
