"""Suggested partners, open payments and the audit sample, against plain Python. All ledger rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from ledgermatch.operators.fuzzy import fuzzy_ambiguous
from ledgermatch.operators.pairing import shared_days, suggest_pairs
from ledgermatch.plans import reports
from ledgermatch.plans.reconcile import reconcile
from tests.conftest import day, ledger, row


def best_by_trial(switch: list[int], bank: list[int], band: int) -> tuple[int, int]:
    """Most pairs and their least total distance, over all ways to pair."""
    few, many = sorted((switch, bank), key=len)
    ways = (
        [abs(a - b) for a, b in zip(few, chosen) if abs(a - b) <= band] for chosen in permutations(many, len(few))
    )
    return max(((len(w), -sum(w)) for w in ways), default=(0, 0))


def test_days_share_as_many_pairs_as_any_way_does():
    draw = random.Random(11)
    for _ in range(600):
        switch, bank = ([draw.randint(1, 6) for _ in range(draw.randint(0, 6))] for _ in range(2))
        band = draw.randint(0, 3)
        found = shared_days(Counter(switch), Counter(bank), band)
        assert all(abs(s - b) <= band and n > 0 for (s, b), n in found.items())
        for side, rows in enumerate((switch, bank)):
            used = Counter()
            for days, n in found.items():
                used[days[side]] += n
            assert used <= Counter(rows)
        assert (sum(found.values()), -sum(abs(s - b) * n for (s, b), n in found.items())) == best_by_trial(switch, bank, band)


def test_large_blocks_need_no_more_steps_than_small_ones():
    n = 10**9
    assert shared_days({1: n, 2: n}, {2: n, 3: n}, 1) == {(1, 2): n, (2, 3): n}


def test_suggestions(spark):
    draw = random.Random(5)
    sides = []
    for name in "SB":
        rows = [
            row(f"{name}-{i}", i, f"{name}{i}", draw.choice([100, 200, 300, None]), counterparty=draw.choice(["Ann", "Ben", None]),
                date=draw.choice([None, *map(day, range(1, 9))]))
            for i in range(70)
        ]
        sides.append(rows)
    run = reconcile(*(ledger(spark, rows) for rows in sides))
    found = suggest_pairs(run.fuzzy).collect()
    open_ids = {r.switch_record_id for r in fuzzy_ambiguous(run.fuzzy).collect()}
    assert open_ids and sorted(r.switch_record_id for r in found) == sorted(open_ids)
    taken = [r.bank_record_id for r in found if r.bank_record_id]
    assert len(taken) == len(set(taken))
    switch, bank = ({r[0]: r for r in rows} for rows in sides)
    got = defaultdict(list)
    for r in found:
        s = switch[r.switch_record_id]
        assert (r.amount_minor, r.counterparty_prefix) == (s[3], s[6])
        if r.bank_record_id:
            b = bank[r.bank_record_id]
            assert (b[3], b[6]) == (s[3], s[6]) and abs((b[8] - s[8]).days) == r.date_distance <= 1
            got[s[3], s[6]].append(r.date_distance)
    for key in {(switch[i][3], switch[i][6]) for i in open_ids}:
        days = [
            Counter(r[8].day for r in rows if (r[3], r[6]) == key and r[8] and (r[0] in open_ids or side))
            for side, rows in enumerate(sides)
        ]
        best = shared_days(*days, 1)
        assert (len(got[key]), sum(got[key])) == (sum(best.values()), sum(abs(s - b) * n for (s, b), n in best.items()))


def test_funds_in_transit_equals_a_count_per_day(spark):
    draw = random.Random(3)
    s, b, spans = [], [], []
    for i in range(80):
        status, currency = draw.choice(["SETTLED", "settled", "FAILED", None]), draw.choice(["INR", "USD", None])
        amount, start, end = draw.choice([5 + i, None]), draw.choice([None, *range(2, 20)]), draw.choice([None, *range(2, 30)])
        missing = draw.random() < 0.3
        dates = [None if d is None else day(d) for d in (start, end)]
        s.append(row(f"S-{i}", i, f"U{i}", amount, status, f"name {i}", dates[0], currency))
        if not missing:
            b.append(row(f"B-{i}", i, f"U{i}", amount, status, f"name {i}", dates[1], currency))
        if start and (status or "").upper() == "SETTLED" and (missing or end):
            spans.append((currency, missing, start, 99 if missing else end, amount or 0))
    expected = set()
    for currency in ("INR", "USD", None):
        for d in range(1, 25):
            late, lost = ([x[4] for x in spans if x[:2] == (currency, m) and x[2] <= d < x[3]] for m in (False, True))
            if late or lost:
                expected.add((day(d), currency, len(late), sum(late), len(lost), sum(lost)))
    found = reports.funds_in_transit(reconcile(ledger(spark, s), ledger(spark, b)), "2024-01-24").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_audit_sample_draws_by_money(spark):
    draw = random.Random(8)
    rows = [(f"S-{i}", f"B-{i}", draw.choice(["INR", "INR", "USD", None]), draw.choice([None, 0, -4, 7, 90, 2000, 10**15]), "why") for i in range(900)]
    rows.append(("S-x", "B-x", "EUR", 1, "why"))
    schema = "switch_record_id string, bank_record_id string, currency string, amount_minor long, match_reason string"
    table = spark.createDataFrame(rows, schema)
    found = {r.switch_record_id: r for r in reports.audit_sample(table, 200, 42).collect()}
    again = {r.switch_record_id: r for r in reports.audit_sample(table.repartition(7), 200, 42).collect()}
    assert found == again
    for currency in ("INR", "USD", "EUR", None):
        own = [r for r in rows if r[2] == currency and (r[3] or 0) > 0]
        total = sum(r[3] for r in own)
        assert sum(found[r[0]].hits for r in own if r[0] in found) == 200
        for r in own:
            hits = found[r[0]].hits if r[0] in found else 0
            assert r[3] * 200 // total <= hits <= -(-r[3] * 200 // total)
