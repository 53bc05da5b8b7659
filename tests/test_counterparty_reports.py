"""Reports on causes, waits and breaks, and listings of repeated references, against plain Python.

All ledger rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from ledgermatch import rules as R
from ledgermatch.operators import duplicates
from ledgermatch.operators.fuzzy import fuzzy_consumed
from ledgermatch.plans import jobs, reports
from ledgermatch.plans.reconcile import reconcile
from tests.conftest import T1, data_dir, day, ledger, row


def test_amount_mismatch_causes(spark):
    amounts = [(500, 5), (7, 700), (10, 11), (300, 290), (800, 790), (50, 60), (90, 20), (4, 4), (None, 3)]
    s = ledger(spark, [row(f"S-{i}", i, f"U{i}", a) for i, (a, _) in enumerate(amounts)])
    b = ledger(spark, [row(f"B-{i}", i, f"U{i}", a) for i, (_, a) in enumerate(amounts)])
    found = sorted(map(tuple, reports.amount_mismatch_causes(reconcile(s, b).exact_pairs).collect()))
    assert [r[2:] for r in found] == [
        (-495, 1, "MINOR_UNIT"), (693, 1, "MINOR_UNIT"), (1, 1, "ROUNDING"), (-10, 2, "CHARGE"), (-10, 2, "CHARGE"),
        (10, 1, "UNEXPLAINED"), (-70, 1, "UNEXPLAINED"),
    ]


def test_waits_lie_within_the_allowed_percentiles(spark):
    draw = random.Random(2)
    waits = {name: [draw.randint(1, 28) for _ in range(size)] for name, size in (("one", 1), ("few", 7), ("many", 900))}
    pairs = [(name, d) for name, days in waits.items() for d in days] + [(None, 3)]
    s = ledger(spark, [row(f"S-{i}", i, f"U{i}", counterparty=name) for i, (name, _) in enumerate(pairs)])
    b = ledger(spark, [row(f"B-{i}", i, f"U{i}", date=day(d)) for i, (_, d) in enumerate(pairs)])
    found = {r.counterparty: r for r in reports.settlement_lag_percentiles(reconcile(s, b).keyed).collect()}
    assert found.keys() == waits.keys()
    for name, days in waits.items():
        hours = sorted((dt.datetime(2024, 1, d) + dt.timedelta(1) - T1).total_seconds() / 3600 for d in days)
        exact = lambda p: hours[max(1, math.ceil(p * len(hours) / 100)) - 1]
        assert found[name].payments == len(days)
        for p, value in ((50, found[name].p50), (90, found[name].p90), (99, found[name].p99)):
            assert exact(p - 1) - 1e-9 <= value <= exact(p + 1) + 1e-9


def test_break_days_equal_trying_every_split(spark):
    draw = random.Random(6)
    rows = [
        (name, draw.randint(1, 12), draw.random() < (0.9 if name == "steady" or d < 6 else 0.2))
        for name in ("steady", "drops") for d in range(12) for _ in range(8)
    ]
    rows += [("all", 1, True), ("all", 2, True), ("none", 1, False), ("none", 2, False), ("one day", 1, True), ("one day", 1, False)]
    s = ledger(spark, [row(f"S-{i}", i, f"U{i}", i + 1, counterparty=n, date=day(d)) for i, (n, d, _) in enumerate(rows)])
    b = ledger(spark, [row(f"B-{i}", i, f"U{i}", i + 1, counterparty=n, date=day(d)) for i, (n, d, ok) in enumerate(rows) if ok])

    def fit(part):
        n, m = len(part), sum(part)
        return sum(k * math.log(k / n) for k in (m, n - m) if k)

    want = {}
    for name in ("steady", "drops"):
        own = [(d, ok) for n, d, ok in rows if n == name]
        parts = {c: ([ok for d, ok in own if d < c], [ok for d, ok in own if d >= c]) for c in sorted({d for d, _ in own})[1:]}
        scores = {c: 2 * (fit(x) + fit(y) - fit([*x, *y])) for c, (x, y) in parts.items()}
        best = min(c for c in scores if scores[c] >= max(scores.values()) - 1e-6)
        x, y = parts[best]
        want[name] = (day(best), len(x), sum(x) / len(x), len(y), sum(y) / len(y), round(scores[best], 6))
    found = reports.match_rate_breaks(s, reconcile(s, b).matches).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want


def test_repeated_references_are_counted_and_represented(spark):
    s = ledger(spark, [row("S-2", 1, "U1", date=day(3)), row("S-1", 2, "U1", date=day(2)), row("S-3", 3, "U3"), row("S-4", 4, None), row("S-5", 5, None)])
    b = ledger(spark, [row("B-3", 3, "U3"), row("B-3", 3, "U3"), row("B-1", 1, "U1")])
    counts = {r.record_id: r.utr_count for r in duplicates.key_multiplicity(s).collect()}
    assert counts == {"S-2": 2, "S-1": 2, "S-3": 1, "S-4": 2, "S-5": 2}
    assert {r.utr for r in reconcile(s, b).duplicate_keys.collect()} == {"U1", "U3", None}
    found = {tuple(r) for r in duplicates.duplicate_representatives(s, R.SWITCH).collect()}
    assert found == {(R.SWITCH, "U1", 1, "S-1", day(2)), (R.SWITCH, None, 4, "S-4", day(1))}


def test_the_fuzzy_pass_uses_up_all_records_with_candidates(spark):
    s = ledger(spark, [row("S-1", 1, "U1"), row("S-2", 2, "U2", amount=8)])
    b = ledger(spark, [row("B-1", 1, "X1"), row("B-2", 2, "X2", date=day(2)), row("B-3", 3, "X3", date=day(9))])
    assert {tuple(r) for r in fuzzy_consumed(reconcile(s, b).fuzzy).collect()} == {("SWITCH", "S-1"), ("BANK", "B-1"), ("BANK", "B-2")}


def test_results_read_back_equal_the_run(spark):
    folder = data_dir("sf0.001")
    found = {(r.source, r["class"]): r["count"] for r in jobs.scan_results(spark, folder).groupBy("source", "class").count().collect()}
    classes = {r.detected_class: r.row_count for r in jobs.class_counts(spark, folder).collect()}
    for name, count in classes.items():
        assert found.get(("matches", name), 0) + found.get(("exceptions", name), 0) == count
    assert sum(n for (source, _), n in found.items() if source == "manifest") == jobs._manifest(spark, folder).count()
