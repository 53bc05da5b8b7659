"""Counterparty names brought together, and ledgers under pseudonyms. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgermatch.operators import pseudonyms, scoring
from ledgermatch.plans import reports
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.sources.ledgers import read_ledger
from tests.conftest import data_dir, ledger, row

KEY = b"a made-up key for these tests"


def test_chained_names_are_one_counterparty(spark):
    # f-e-d-c-b-a is one chain; "A" differs from "a", "" is a name, NULL connects nothing.
    pairs = [("f", "e"), ("d", "e"), ("d", "c"), ("b", "c"), ("b", "a"), ("A", "A"), ("", "é"), (None, "x"), (None, "y"), ("z", None)]
    s = ledger(spark, [row(f"S-{i}", i, f"U{i}", counterparty=a) for i, (a, _) in enumerate(pairs)] + [row("S-n", 99, "only", counterparty="new")])
    b = ledger(spark, [row(f"B-{i}", i, f"U{i}", counterparty=c) for i, (_, c) in enumerate(pairs)])
    found = reports.counterparty_directory(s, b, reconcile(s, b).exact_pairs).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("a", "a", 0, 1), ("b", "a", 2, 0), ("c", "a", 0, 2), ("d", "a", 2, 0), ("e", "a", 0, 2), ("f", "a", 1, 0),
        ("A", "A", 1, 1), ("", "", 1, 0), ("é", "", 0, 1), ("x", "x", 0, 1), ("y", "y", 0, 1), ("z", "z", 1, 0), ("new", "new", 1, 0),
    ])


def test_numbers_keep_apart_and_depend_on_the_key():
    draw = random.Random(4)
    values = [0, 1, -1, 2**63 - 1, -(2**63), *range(2, 3000), *(draw.getrandbits(62) for _ in range(3000))]
    hidden = [pseudonyms.hidden_number(KEY, v) for v in values]
    assert len(set(hidden)) == len(set(values)) and all(-(2**63) <= h < 2**63 for h in hidden)
    assert not set(hidden) & {pseudonyms.hidden_number(KEY + b"!", v) for v in values}


def test_names_share_a_prefix_exactly_if_the_originals_do():
    names = ["", "Ann", "Anna", "x" * 15, "x" * 16, "x" * 17, "x" * 16 + "y", "é" * 16 + "a", "é" * 16 + "b"]
    hidden = [pseudonyms.hidden_name(KEY, n, 16) for n in names]
    assert len(set(hidden)) == len(names)
    for n, h in zip(names, hidden):
        assert [g[:16] == h[:16] for g in hidden] == [m[:16] == n[:16] for m in names]


def test_a_short_key_is_refused(spark):
    with pytest.raises(ValueError):
        pseudonyms.hide_ledger(ledger(spark, []), b"short")


def test_hidden_ledgers_reconcile_and_score_alike(spark):
    folder = data_dir("sf0.001")
    plain = [read_ledger(spark, f"{folder}/{t}.parquet") for t in ("switch_ledger", "bank_settlement")]
    labels = spark.read.parquet(f"{folder}/defect_manifest.parquet")
    outcomes = []
    for ledgers, manifest in (
        (plain, labels), ([pseudonyms.hide_ledger(x, KEY) for x in plain], pseudonyms.hide_labels(labels, KEY))
    ):
        run = reconcile(*ledgers, as_of="2026-01-05")
        counts = [sorted(map(tuple, x.groupBy("detected_class").count().collect()), key=str) for x in (run.matches, run.exceptions)]
        confusion = scoring.class_confusion(scoring.expected_defects(manifest), scoring.detected_defects(run.matches, run.exceptions))
        scores = scoring.class_precision_recall(confusion).where("defect_class <> 'DUPLICATE'")
        outcomes.append((counts, sorted(map(tuple, scores.collect()))))
    assert outcomes[0] == outcomes[1]
