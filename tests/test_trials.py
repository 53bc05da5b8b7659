"""Reviews and trials of the matching rules, against plain Python and rows worked out by hand.

All ledger rows here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators import fuzzy
from ledgermatch.operators.repair import repair_suggestions
from ledgermatch.plans import landings, trials
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.plans.run import score
from ledgermatch.session import new_run_dir
from ledgermatch.sources.ledgers import tag_side
from tests.conftest import day, ledger, row
from tests.test_restated import updates


def crowded_ledgers(spark, seed=3):
    """Many leftover rows on a few amounts, names and days."""
    draw = random.Random(seed)
    names = ["Long Common Name One", "Long Common Name Two", "Short"]

    def rows(side, count):
        return [
            row(f"{side}-{i}", i, f"{side}{i}", draw.choice([5, 7]), counterparty=draw.choice(names), date=day(draw.randint(1, 9)))
            for i in range(count)
        ]

    return rows("S", 40), rows("B", 60)


def test_top_candidates_equal_ranking_all_pairs(spark):
    s, b = crowded_ledgers(spark)
    run = reconcile(ledger(spark, s), ledger(spark, b))
    pairs = {
        x[0]: sorted((abs((x[8] - y[8]).days), y[0]) for y in b if x[3] == y[3] and x[6][:16] == y[6][:16] and abs((x[8] - y[8]).days) < 2)
        for x in s
    }
    wanted_by = lambda bank: sum(any(bank == b_id for _, b_id in found) for found in pairs.values())
    want = {
        (s_id, b_id, rank, distance, wanted_by(b_id), b_id.replace("-", ""), len(found))
        for s_id, found in pairs.items()
        if len(found) > 1 or (found and wanted_by(found[0][1]) > 1)
        for rank, (distance, b_id) in enumerate(found[:3], 1)
    }
    assert want and {tuple(r) for r in fuzzy.top_candidates(run.fuzzy, 3).collect()} == want


def test_repair_suggestions(spark):
    s = [
        row("S-1", 1, "ABCDEF12"), row("S-2", 2, " xyz1234 ", amount=None), row("S-3", 3, "SAME9999"), row("S-4", 4, "same8888"),
        row("S-5", 5, None), row("S-6", 6, "  "), row("S-7", 7, "WXYZ"),
    ]
    b = [
        row("B-1", 1, "abcd", amount=90, date=day(3)), row("B-2", 2, "XYZ1234"), row("B-3", 3, "SAME"), row("B-4", 4, "same9999 "),
        row("B-5", 5, None), row("B-6", 6, ""), row("B-7", 7, "WX"),
    ]
    found = repair_suggestions(ledger(spark, s), ledger(spark, b))
    assert sorted(map(tuple, found.collect())) == [
        ("S-1", "B-1", "CUT", -10, 2, True),
        ("S-2", "B-2", "SAME", None, 0, True),
        ("S-3", "B-3", "CUT", 0, 0, False),
        ("S-3", "B-4", "SAME", 0, 0, False),
        ("S-4", "B-3", "CUT", 0, 0, False),
    ]


def test_each_trial_equals_a_run_with_its_rules(spark):
    s, b = crowded_ledgers(spark, 4)
    s += [row("S-90", 90, "U90"), row("S-91", 91, "U91"), row("S-91-DUP", 91, "U91")]
    b += [row("B-90", 90, "U90", amount=1)]
    switch, bank = ledger(spark, s), ledger(spark, b)
    labels = spark.createDataFrame([(90, R.AMOUNT_MISMATCH), (3, R.REFERENCE_MANGLED), (3, R.REFERENCE_MANGLED)], "txn_id long, defect_class string")
    found = trials.compare_fuzzy_rules(reconcile(switch, bank), labels, [4, 16], [0, 2]).collect()
    for length, band in ((4, 2), (16, 0)):
        run = reconcile(switch, bank, rules=R.MatchRules(prefix_length=length, date_band_days=band))
        want = [tuple(r) for r in score(labels, run.matches, run.exceptions).collect()]
        assert [tuple(r)[2:] for r in found if tuple(r)[:2] == (length, band)] == want


def test_defect_rates_nest_and_list_every_class(spark):
    clean = spark.range(400).select(
        F.col("id").alias("txn_id"),
        F.concat(F.lit("U"), F.upper(F.left(F.md5(F.col("id").cast("string")), F.lit(12)))).alias("utr"),
        (1000 + F.col("id")).alias("amount_minor"),
        F.lit("INR").alias("currency"), F.lit("SETTLED").alias("status"), F.format_string("Payee %d", "id").alias("counterparty"),
        F.lit("2024-01-01 10:00:00").cast("timestamp_ntz").alias("txn_time"), F.lit("2024-01-01").cast("date").alias("settlement_date"),
    )
    assigned, _ = trials.damaged_views(clean, [5, 20, 100], 7)
    damaged = {rate: set() for rate in (5, 20, 100)}
    for r in assigned.where("defect_class is not null").collect():
        damaged[r.rate_per_mille].add(r.txn_id)
    assert {rate: len(ids) for rate, ids in damaged.items()} == {5: 14, 20: 56, 100: 280}
    assert damaged[5] < damaged[20] < damaged[100]
    found = trials.score_defect_rates(clean, [0, 20], 7, new_run_dir(spark, "test-rates")).collect()
    assert len(found) == 16
    for r in found:
        expected = 8 if r.rate_per_mille and r.defect_class != R.AMBIGUOUS else 0
        assert tuple(r)[2:] == (expected, expected, expected, 0, 1.0, 1.0), r


def test_a_record_that_opens_matches_and_reopens_counts_once(spark):
    s = ledger(spark, [row("S-1", 1, "U1"), row("S-2", 2, "U2", amount=7), row("S-3", 3, "U3", amount=8), row("S-9", 9, "U9", amount=9)])
    b = ledger(spark, [row("B-2", 2, "U2", amount=7), row("B-3", 3, "U3", amount=80), row("B-9", 9, "U9", amount=9)])
    later_bank = updates(
        spark,
        (1, day(6), row("B-1", 1, "U1")),  # matches S-1 after two days,
        (2, day(8), row("B-1", 1, "U1", amount=3)),  # which opens again,
        (3, day(9), row("B-1", 1, "U1")),  # and matches again
        (4, day(2), row("B-3", 3, "U3", amount=8)),  # dated before the ledgers landed
        (5, day(7), row("B-2", 2, "U2", amount=6)),  # matched first, open later
    )
    ledgers = tag_side(s, R.SWITCH).unionByName(tag_side(b, R.BANK))
    leftovers = reconcile(s, b).exact_residuals
    outcomes = landings.outcomes_by_landing(
        ledgers, tag_side(later_bank, R.BANK), tag_side(leftovers[0], R.SWITCH).unionByName(tag_side(leftovers[1], R.BANK)),
        "2024-01-04", new_run_dir(spark, "test-lag"),
    )
    assert [tuple(r) for r in landings.late_match_lag(outcomes).collect()] == [(R.SWITCH, R.MISSING_IN_BANK, 2, 1)]
    nothing = landings.outcomes_by_landing(
        ledgers, tag_side(later_bank, R.BANK).limit(0), ledgers.limit(0), "2024-01-04", new_run_dir(spark, "test-lag")
    )
    assert landings.late_match_lag(nothing).count() == 0
