"""Labelled defect injection: exact quotas, laws of each damage, round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators import inject
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.plans.run import score
from ledgermatch.operators.scoring import verification_gate
from tests.conftest import data_dir


def round_trip(spark, count, seed, rates):
    clean = inject.synthesize_ledger(spark, count, seed)
    lab = inject.generate_labelled(spark, clean, rates, seed)
    run = reconcile(lab.switch, lab.bank, as_of="2030-01-01")
    # Read more than once below, and a few rows.
    metrics = score(lab.manifest, run.matches, run.exceptions).cache()
    return lab, run, metrics


def test_quota_truncates_double_product():
    assert inject.defect_quotas(100, {c: 0.0 for c in R.DEFECT_CLASSES} | {R.DUPLICATE: 0.29})[R.DUPLICATE] == 28
    assert inject.defect_quotas(199)[R.DUPLICATE] == 0
    assert inject.defect_quotas(200)[R.DUPLICATE] == 1


@pytest.mark.parametrize(
    "rates",
    [{"NOT_A_CLASS": 0.1}, {R.DUPLICATE: 1.5}, {R.DUPLICATE: -0.1}, {c: 0.2 for c in R.DEFECT_CLASSES}],
)
def test_bad_rates_are_rejected(rates):
    with pytest.raises(ValueError):
        inject.defect_quotas(100, rates)


def test_synthesize_rejects_empty(spark):
    with pytest.raises(ValueError):
        inject.synthesize_ledger(spark, 0, 1)


def test_synthetic_ledger_shape(spark):
    df = inject.synthesize_ledger(spark, 50, 42)
    rows = df.orderBy("txn_id").collect()
    assert [r["txn_id"] for r in rows] == list(range(1, 51))
    assert rows[0]["utr"] == "UTR-0000002A-000000001-CHK007919"
    assert rows[0]["counterparty"] == "CP000000000001-PAYMENTS"
    assert all(100 <= r["amount_minor"] <= 499_999 for r in rows)
    assert {r["currency"] for r in rows} <= {"INR", "USD"}
    assert all(r["settlement_date"] == r["txn_time"].date() for r in rows)


def test_damage_depends_on_neither_order_nor_partitioning(spark):
    clean = spark.read.parquet(data_dir("odd") + "/clean_ledger.parquet")
    rates = {R.DUPLICATE: 0.03, R.MISSING_IN_BANK: 0.0}
    one = inject.generate_labelled(spark, clean.orderBy(F.desc("amount_minor")).coalesce(1), rates, 77)
    many = inject.generate_labelled(spark, clean.repartition(11, "counterparty"), rates, 77)
    for x, y in ((one.switch, many.switch), (one.bank, many.bank), (one.manifest, many.manifest)):
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def test_assign_gives_exact_disjoint_quotas(spark):
    clean = spark.read.parquet(data_dir("odd") + "/clean_ledger.parquet").select(*inject.CLEAN_COLUMNS)
    n = clean.count()
    quotas = inject.defect_quotas(n, {R.DUPLICATE: 0.02, R.LATE_SETTLEMENT: 0.0})
    got = {r[0]: r[1] for r in inject.assign_defects(clean, quotas, 5).groupBy("defect_class").count().collect()}
    assert got.pop(None) == n - sum(quotas.values())
    assert got == {c: q for c, q in quotas.items() if q}


@pytest.mark.parametrize("absent", [R.MISSING_IN_SWITCH, R.DUPLICATE, R.REFERENCE_MANGLED])
def test_all_classes_but_one_are_found_at_unequal_rates(spark, absent):
    rates = {c: 0.004 * n for n, c in enumerate(R.DEFECT_CLASSES, 1)} | {absent: 0.0}
    lab, run, metrics = round_trip(spark, 1500, len(absent), rates)
    found = {r.defect_class: (r.expected, r.actual, r.true_positives) for r in metrics.collect()}
    assert found == {c: (q, q, q) for c, q in lab.quotas.items() if c != absent}
    gate = verification_gate(metrics).first()
    assert gate["passes"] is True and gate["class_count"] == 6


def test_a_large_ledger_passes_the_gate(spark):
    lab, run, metrics = round_trip(spark, 130_000, 615, {R.REFERENCE_MANGLED: 0.02})
    gate = verification_gate(metrics).first()
    assert gate["passes"] is True and gate["class_count"] == 7
    want = {c: 2600 if c == R.REFERENCE_MANGLED else 650 for c in R.DEFECT_CLASSES}
    assert {r["defect_class"]: r["defect_count"] for r in lab.counts.collect()} == want


def test_laws_of_each_damage(spark):
    clean = spark.read.parquet(data_dir("odd") + "/clean_ledger.parquet").select(*inject.CLEAN_COLUMNS)
    n = clean.count()
    q = inject.defect_quotas(n)[R.DUPLICATE]
    views = inject.split_views(inject.assign_defects(clean, inject.defect_quotas(n), 42)).cache()
    assert views.count() == 2 * n
    assert inject.inject_missing(views).count() == 2 * n - 2 * q
    dup = inject.inject_duplicates(views, 42)
    assert dup.count() == 2 * n + q
    per_txn = dup.where(F.col("defect_class") == R.DUPLICATE).groupBy("txn_id", "side").count()
    assert per_txn.where("count = 2").count() == q

    def pairs(df):
        s = df.where("side = 'SWITCH'").select("txn_id", *[F.col(c).alias("s_" + c) for c in ("amount_minor", "status", "settlement_date", "utr")])
        b = df.where("side = 'BANK'").select("txn_id", *[F.col(c).alias("b_" + c) for c in ("amount_minor", "status", "settlement_date", "utr")])
        return s.join(b, "txn_id")

    amt = pairs(inject.inject_amount_mismatch(views))
    assert amt.where("b_amount_minor = s_amount_minor + 1").count() == q
    assert amt.where("b_amount_minor != s_amount_minor").count() == q
    late = pairs(inject.inject_late_settlement(views))
    assert late.where("datediff(b_settlement_date, s_settlement_date) = 1").count() == q
    assert late.where("b_settlement_date != s_settlement_date").count() == q
    utr = pairs(inject.inject_mangled_reference(views)).where("b_utr != s_utr").collect()
    assert len(utr) == q
    assert all(r["b_utr"] in (r["s_utr"].lower(), r["s_utr"][:-4]) for r in utr)
    status = inject.inject_status_mismatch(views)
    changed = pairs(status).where("b_status != s_status").select("txn_id")
    classes = {r[0] for r in changed.join(views.select("txn_id", "defect_class").distinct(), "txn_id").select("defect_class").collect()}
    assert classes <= {R.STATUS_MISMATCH}
    views.unpersist()


def test_manifest_labels(spark):
    clean = inject.synthesize_ledger(spark, 1000, 3)
    lab = inject.generate_labelled(spark, clean, seed=3)
    rows = lab.manifest.collect()
    assert len(rows) == 7 * 5 and len({r["txn_id"] for r in rows}) == len(rows)
    for r in rows:
        if r["defect_class"] == R.DUPLICATE:
            assert (r["side"], r["detail"]) in {(R.SWITCH, R.DUPLICATE_SWITCH_DETAIL), (R.BANK, R.DUPLICATE_BANK_DETAIL)}
        else:
            assert (r["side"], r["detail"]) == R.INJECTION_LABELS[r["defect_class"]]
    assert lab.switch.count() + lab.bank.count() == 2 * 1000 - 10 + 5


def test_counts_include_zero_classes(spark):
    clean = inject.synthesize_ledger(spark, 100, 3)
    lab = inject.generate_labelled(spark, clean, {c: 0.0 for c in R.DEFECT_CLASSES} | {R.DUPLICATE: 0.05}, 3)
    got = {r["defect_class"]: r["defect_count"] for r in lab.counts.collect()}
    assert got == {c: (5 if c == R.DUPLICATE else 0) for c in R.DEFECT_CLASSES}
