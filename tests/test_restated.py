"""Restated ledgers and the reports on open items, with rows worked out by hand.

All ledger rows here are made up for the tests.
"""

from __future__ import annotations

from ledgermatch import rules as R
from ledgermatch.operators.restate import restate
from ledgermatch.plans import jobs, reports
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.sources.ledgers import LEDGER_SCHEMA
from tests.conftest import data_dir, day, ledger, row

UPDATES = "delivery_id long, delivered_on date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA)


def updates(spark, *rows):
    """Rows given as (delivery id, delivery day, ledger row)."""
    return spark.createDataFrame([(n, on, *r) for n, on, r in rows], UPDATES)


def test_the_last_version_replaces_all_rows_of_its_record(spark):
    delivered = ledger(spark, [row("S-1", 1, "U1"), row("S-1", 1, "U1"), row("S-2", 2, "U2"), row("S-2", 2, "U2")])
    later = updates(
        spark,
        (9, day(6), row("S-1", 1, "U1", amount=5)),
        (2, day(7), row("S-1", 1, "U1", amount=7)),
        (3, day(7), row("S-1", None, None, amount=None)),
        (4, day(6), row("S-3", 3, "U3")),
    )
    once = restate(delivered, later)
    got = sorted((r.record_id, r.amount_minor, r.delivered_on) for r in once.where("record_id <> 'S-1'").collect())
    assert got == [("S-2", 100, None), ("S-2", 100, None), ("S-3", 100, day(6))]
    (replaced,) = once.where("record_id = 'S-1'").collect()
    assert (replaced.utr, replaced.amount_minor, replaced.delivered_on) == (None, None, day(7))
    key = lambda df: sorted(map(str, df.drop("delivered_on").collect()))
    assert key(restate(once, later)) == key(once)
    assert key(restate(delivered, later.limit(0))) == key(delivered)


def test_queue_delta_follows_the_named_record(spark):
    schema = "switch_record_id string, bank_record_id string, exception_class string"
    before = spark.createDataFrame([("S-1", "B-1", "A"), ("S-2", None, "A"), (None, "B-3", "C")], schema)
    after = spark.createDataFrame([("S-1", "B-9", "B"), (None, "B-3", "C"), (None, "B-1", "C")], schema)
    assert sorted(map(tuple, reports.exception_queue_delta(before, after).collect())) == [
        ("BANK", "B-1", "OPENED", None, "C"),
        ("BANK", "B-3", "STILL_OPEN", "C", "C"),
        ("SWITCH", "S-1", "STILL_OPEN", "A", "B"),
        ("SWITCH", "S-2", "CLOSED", "A", None),
    ]


def test_bridge_and_profile(spark):
    s = ledger(spark, [
        row("S-1", 1, "U1"), row("S-2", 2, "U2", amount=40), row("S-3", 3, "U3", amount=None, currency=None),
        row("S-4", 4, "U4", amount=70, counterparty="Long Prefix Name One"),
    ])
    b = ledger(spark, [
        row("B-1", 1, "U1"), row("B-4", 4, "u4", amount=70, counterparty="Long Prefix Name Two"),
        row("B-5", 5, "U5", amount=9, counterparty=None),
    ])
    run = reconcile(s, b, "2024-01-05")
    outcomes = reports.record_outcomes(s, b, run.matches, run.exceptions)
    bridge = reports.ledger_balance_bridge(s, b, outcomes)
    assert {r[:2]: r[2:] for r in map(tuple, bridge.collect())} == {
        ("INR", "MATCHED"): (2, 170, 2, 170, 0),
        ("INR", R.MISSING_IN_BANK): (1, 40, 0, 0, -40),
        (None, R.MISSING_IN_BANK): (1, 0, 0, 0, 0),
        ("INR", R.MISSING_IN_SWITCH): (0, 0, 1, 9, 9),
    }
    profile = reports.counterparty_residual_profile(run)
    assert {r[0]: r[1:] for r in map(tuple, profile.collect())} == {
        "Long Prefix Name": (1, 1, 1, 1, 1, 1.0),
        "Blue Heron Books": (2, 0, 0, 0, 0, 0.0),
        None: (0, 1, 0, 0, 0, 0.0),
    }


def test_jobs_keep_their_totals(spark):
    folder = data_dir("sf0.001")
    delta = {r[0]: r[1] for r in jobs.exception_queue_delta(spark, folder).groupBy("change").count().collect()}
    assert delta["CLOSED"] + delta["STILL_OPEN"] == jobs.exceptions_final(spark, folder).count()
    bridge = jobs.ledger_balance_bridge(spark, folder).selectExpr("sum(switch_rows)", "sum(bank_rows)").first()
    assert tuple(bridge) == tuple(
        spark.read.parquet(jobs.table_path(folder, t)).count() for t in (jobs.SWITCH_TABLE, jobs.BANK_TABLE)
    )
    profile = jobs.counterparty_residual_profile(spark, folder).selectExpr("sum(matched_pairs)", "sum(switch_rows + bank_rows)")
    assert tuple(profile.first()) == (jobs.fuzzy_matches(spark, folder).count(), jobs.exact_residuals(spark, folder).count())
