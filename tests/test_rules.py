"""The matching rules on small hand-built ledgers, one behaviour per test.

All references, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import aging_bucket
from ledgermatch.operators import scoring
from ledgermatch.plans.reconcile import reconcile, run_summary
from ledgermatch.plans.run import score
from ledgermatch.sources.ledgers import normalize
from tests.conftest import day, ledger, row

AS_OF = "2024-01-05"


def outcome(spark, switch_rows, bank_rows):
    run = reconcile(ledger(spark, switch_rows), ledger(spark, bank_rows), as_of=AS_OF)
    return [r.asDict() for r in run.matches.collect()], [r.asDict() for r in run.exceptions.collect()]


def test_clean_pair_matches_exactly(spark):
    m, e = outcome(spark, [row("S-1", 1, "U1")], [row("B-1", 1, "U1")])
    assert e == []
    assert [(x["switch_record_id"], x["bank_record_id"], x["match_reason"], x["detected_class"]) for x in m] == [
        ("S-1", "B-1", R.EXACT_REASON, None)
    ]


def test_duplicate_on_both_sides_gives_one_exception(spark):
    m, e = outcome(
        spark,
        [row("S-1", 1, "U1"), row("S-1-DUP", 1, "U1")],
        [row("B-1", 1, "U1"), row("B-1-DUP", 1, "U1")],
    )
    assert m == []
    assert [(x["exception_class"], x["side"], x["switch_record_id"], x["bank_record_id"]) for x in e] == [
        (R.DUPLICATE, R.BOTH, "S-1", "B-1")
    ]


def test_key_repeated_on_one_side_hides_the_single_partner(spark):
    m, e = outcome(spark, [row("S-1", 1, "U1"), row("S-2", 2, "U1")], [row("B-1", 1, "U1")])
    assert m == []
    assert [(x["side"], x["bank_record_id"], x["bank_utr"]) for x in e] == [(R.SWITCH, None, None)]


def test_duplicate_representative_takes_each_minimum_separately(spark):
    m, e = outcome(spark, [row("S-1", 9, "U1", date=day(3)), row("S-2", 3, "U1", date=day(2))], [])
    assert [(x["switch_record_id"], x["txn_id"], x["settlement_date"]) for x in e] == [("S-1", 3, day(2))]


def test_any_number_of_copies_gives_one_duplicate(spark):
    _, e = outcome(spark, [row(f"S-{i}", i, "U1") for i in range(5)], [])
    assert len(e) == 1


def test_two_null_keys_on_switch_are_one_duplicate_labelled_bank(spark):
    _, e = outcome(spark, [row("S-1", 1, None), row("S-2", 2, None)], [])
    assert [(x["exception_class"], x["side"], x["switch_utr"]) for x in e] == [(R.DUPLICATE, R.BANK, None)]


def test_null_groups_on_both_sides_never_pair(spark):
    _, e = outcome(spark, [row("S-1", 1, None), row("S-2", 2, None)], [row("B-1", 3, None), row("B-2", 4, None)])
    assert sorted(x["exception_class"] for x in e) == [R.DUPLICATE, R.DUPLICATE]


def test_lone_null_keys_go_to_the_fuzzy_pass(spark):
    m, e = outcome(spark, [row("S-1", 1, None)], [row("B-1", 2, None)])
    assert e == []
    assert [(x["detected_class"], x["bank_txn_id"]) for x in m] == [(R.REFERENCE_MANGLED, 2)]


def test_exact_match_ignores_currency_and_counterparty(spark):
    m, _ = outcome(
        spark, [row("S-1", 1, "U1", currency="INR")], [row("B-1", 2, "U1", currency="USD", counterparty="OTHER")]
    )
    assert len(m) == 1 and m[0]["detected_class"] is None


def test_two_failed_rows_match(spark):
    m, _ = outcome(spark, [row("S-1", 1, "U1", status="FAILED")], [row("B-1", 1, "U1", status="FAILED")])
    assert len(m) == 1


@pytest.mark.parametrize(
    "bank, expected",
    [
        (dict(amount=101), R.AMOUNT_MISMATCH),
        (dict(status="FAILED"), R.STATUS_MISMATCH),
        (dict(date=day(2)), R.LATE_SETTLEMENT),
        (dict(date=dt.date(2023, 12, 20)), R.LATE_SETTLEMENT),
        (dict(amount=101, status="FAILED", date=day(4)), R.AMOUNT_MISMATCH),
        (dict(status="FAILED", date=day(4)), R.STATUS_MISMATCH),
        (dict(amount=None, status="FAILED"), R.STATUS_MISMATCH),
    ],
)
def test_disagreeing_pair_gets_one_class_by_precedence(spark, bank, expected):
    m, e = outcome(spark, [row("S-1", 1, "U1")], [row("B-1", 1, "U1", **bank)])
    assert m == []
    assert [(x["exception_class"], x["side"]) for x in e] == [(expected, R.BOTH)]


@pytest.mark.parametrize("bank", [dict(amount=None), dict(status=None), dict(date=None)])
def test_pair_differing_only_through_null_vanishes(spark, bank):
    m, e = outcome(spark, [row("S-1", 1, "U1")], [row("B-1", 1, "U1", **bank)])
    assert m == [] and e == []


def test_fuzzy_match_when_both_are_each_others_only_candidate(spark):
    m, e = outcome(spark, [row("S-1", 1, "UTR-ABCD1234")], [row("B-1", 1, "utr-abcd1234", date=day(2))])
    assert e == []
    assert [(x["detected_class"], x["match_reason"], x["bank_settlement_date"]) for x in m] == [
        (R.REFERENCE_MANGLED, R.FUZZY_REASON, day(2))
    ]


def test_fuzzy_pass_ignores_status(spark):
    m, _ = outcome(spark, [row("S-1", 1, "A", status="FAILED")], [row("B-1", 1, "a")])
    assert [(x["detected_class"], x["status"]) for x in m] == [(R.REFERENCE_MANGLED, "FAILED")]


def test_dates_two_days_apart_are_not_candidates(spark):
    m, e = outcome(spark, [row("S-1", 1, "A")], [row("B-1", 1, "a", date=day(3))])
    assert m == []
    assert sorted(x["exception_class"] for x in e) == [R.MISSING_IN_BANK, R.MISSING_IN_SWITCH]


def test_prefix_is_sixteen_characters(spark):
    same16 = ("ABCDEFGHIJKLMNOP-ONE", "ABCDEFGHIJKLMNOP-TWO")
    m, _ = outcome(spark, [row("S-1", 1, "A", counterparty=same16[0])], [row("B-1", 1, "a", counterparty=same16[1])])
    assert len(m) == 1
    m, e = outcome(
        spark, [row("S-1", 1, "A", counterparty="ABCDEFGHIJKLMNOx")], [row("B-1", 1, "a", counterparty="ABCDEFGHIJKLMNOy")]
    )
    assert m == [] and len(e) == 2


def test_prefix_counts_characters_not_bytes(spark):
    # Devanagari letters take three bytes each in UTF-8.
    name = "क" * 16
    m, _ = outcome(spark, [row("S-1", 1, "A", counterparty=name + "X")], [row("B-1", 1, "a", counterparty=name + "Y")])
    assert len(m) == 1


def test_null_amount_or_counterparty_has_no_candidate(spark):
    _, e = outcome(spark, [row("S-1", 1, "A", amount=None)], [row("B-1", 1, "a", amount=None)])
    assert sorted(x["exception_class"] for x in e) == [R.MISSING_IN_BANK, R.MISSING_IN_SWITCH]
    _, e = outcome(spark, [row("S-1", 1, "A", counterparty=None)], [row("B-1", 1, "a", counterparty=None)])
    assert len(e) == 2


def test_three_candidates_name_the_smallest_bank_id(spark):
    banks = [row(f"B-{n}", 40 + n, f"paid-{n}") for n in (7, 3, 5)]
    m, e = outcome(spark, [row("S-4", 4, "order-4")], banks)
    assert not m and [(x["exception_class"], x["bank_record_id"]) for x in e] == [(R.AMBIGUOUS, "B-3")]


def test_ids_rank_as_strings(spark):
    _, e = outcome(spark, [row("S-1", 1, "X")], [row("B-2", 2, "Y"), row("B-10", 3, "Z")])
    assert [x["bank_record_id"] for x in e] == ["B-10"]


def test_closer_date_ranks_first(spark):
    _, e = outcome(spark, [row("S-1", 1, "X", date=day(2))], [row("B-1", 2, "Y", date=day(1)), row("B-9", 3, "Z", date=day(2))])
    assert [x["bank_record_id"] for x in e] == ["B-9"]


def test_shared_candidate_gives_one_exception_per_switch_record(spark):
    m, e = outcome(spark, [row("S-1", 1, "X"), row("S-2", 2, "Y")], [row("B-1", 3, "Z")])
    assert m == []
    assert sorted((x["switch_record_id"], x["bank_record_id"]) for x in e) == [("S-1", "B-1"), ("S-2", "B-1")]


def test_tie_break_never_chooses_a_match(spark):
    m, e = outcome(
        spark,
        [row("S-1", 1, "P", date=day(1)), row("S-3", 3, "Q", date=day(3))],
        [row("B-2", 2, "R", date=day(2)), row("B-4", 4, "T", date=day(4))],
    )
    assert m == []
    assert sorted(x["exception_class"] for x in e) == [R.AMBIGUOUS, R.AMBIGUOUS]
    assert "B-4" not in {x["bank_record_id"] for x in e}


def test_missing_classes_name_the_absent_side(spark):
    _, e = outcome(spark, [row("S-1", 1, "X")], [row("B-1", 2, "Y", amount=5)])
    got = sorted((x["exception_class"], x["side"], x["severity"], x["switch_record_id"], x["bank_record_id"]) for x in e)
    assert got == [
        (R.MISSING_IN_BANK, R.BANK, R.CRITICAL, "S-1", None),
        (R.MISSING_IN_SWITCH, R.SWITCH, R.CRITICAL, None, "B-1"),
    ]


def test_aging_buckets(spark):
    dates = [dt.date(2024, 1, 6), dt.date(2024, 1, 4), dt.date(2024, 1, 3), dt.date(2023, 12, 29), dt.date(2023, 12, 28), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(aging_bucket("d", AS_OF)).collect()]
    assert got == ["0-1d", "0-1d", "2-7d", "2-7d", "8d+", "8d+"]


def test_severity_per_class(spark):
    m, e = outcome(spark, [row("S-1", 1, "U1"), row("S-2", 2, "U2")], [row("B-1", 1, "U1", date=day(2)), row("B-2", 2, "U2", amount=7)])
    assert sorted((x["exception_class"], x["severity"]) for x in e) == [
        (R.AMOUNT_MISMATCH, R.HIGH),
        (R.LATE_SETTLEMENT, R.MEDIUM),
    ]


def summary(spark, switch_rows, bank_rows):
    run = reconcile(ledger(spark, switch_rows), ledger(spark, bank_rows), as_of=AS_OF)
    return run_summary(run.input_counts, run.matches, run.exceptions).first().asDict()


def test_summary_counts_repeats_and_fuzzy_matches(spark):
    s = summary(spark, [row("S-1", 1, "U1"), row("S-1", 1, "U1"), row("S-2", 2, "A")], [row("B-2", 2, "a")])
    assert (s["switch_rows"], s["bank_rows"], s["match_rows"], s["exception_rows"]) == (3, 1, 1, 1)
    assert s["match_rate"] == pytest.approx(1 / 3)
    assert s["per_class_counts"] == {R.DUPLICATE: 1, R.REFERENCE_MANGLED: 1}
    assert s["file_level_alarm"] is None


def test_empty_bank_raises_alarm_and_empty_switch_does_not(spark):
    s = summary(spark, [row("S-1", 1, "U1")], [])
    assert s["file_level_alarm"] == R.BANK_INPUT_EMPTY and s["per_class_counts"] == {R.MISSING_IN_BANK: 1}
    s = summary(spark, [], [row("B-1", 1, "U1")])
    assert s["file_level_alarm"] is None and s["match_rate"] == 0.0


def test_normalize_rounds_fractions_and_drops_extra_columns(spark):
    raw = spark.createDataFrame(
        [("S-1", 1, "U1", 1.7, "INR", "SETTLED", "X", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), "extra")],
        "record_id string, txn_id long, utr string, amount_minor double, currency string, status string, "
        "counterparty string, txn_time timestamp_ntz, settlement_date date, note string",
    )
    out = normalize(raw)
    assert "note" not in out.columns and out.first()["amount_minor"] == 2
    assert dict(out.dtypes)["amount_minor"] == "bigint"


def test_normalize_fails_on_missing_column_and_fractional_string(spark):
    raw = spark.createDataFrame([("S-1", 1)], "record_id string, txn_id long")
    with pytest.raises(AnalysisException):
        normalize(raw)
    bad = spark.createDataFrame(
        [("S-1", 1, "U1", "1.7", "INR", "SETTLED", "X", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1))],
        "record_id string, txn_id long, utr string, amount_minor string, currency string, status string, "
        "counterparty string, txn_time timestamp_ntz, settlement_date date",
    )
    with pytest.raises(Exception):
        normalize(bad).collect()


def test_scoring_counts_distinct_pairs_and_null_ids_as_false_positives(spark):
    manifest = spark.createDataFrame([(1, R.DUPLICATE, "BANK", "x"), (1, R.DUPLICATE, "BANK", "x")], "txn_id long, defect_class string, side string, detail string")
    exc = spark.createDataFrame(
        [(1, R.DUPLICATE), (1, R.DUPLICATE), (None, R.DUPLICATE)], "txn_id long, detected_class string"
    )
    matches = spark.createDataFrame([], "txn_id long, detected_class string")
    got = {r["defect_class"]: r.asDict() for r in score(manifest, matches, exc).collect()}
    d = got[R.DUPLICATE]
    assert (d["expected"], d["actual"], d["true_positives"], d["false_positives"]) == (1, 2, 1, 1)
    assert d["recall"] == 1.0 and d["precision"] == 0.5
    gate = scoring.verification_gate(score(manifest, matches, exc)).first()
    assert gate["passes"] is False and gate["total_false_positives"] == 1


def test_empty_scoring_passes(spark):
    manifest = spark.createDataFrame([], "txn_id long, defect_class string, side string, detail string")
    out = spark.createDataFrame([], "txn_id long, detected_class string")
    gate = scoring.verification_gate(score(manifest, out, out)).first()
    assert (gate["class_count"], gate["total_false_positives"], gate["passes"]) == (0, 0, True)
    report = scoring.verification_report(score(manifest, out, out)).first()
    assert report["passes"] is True and report["per_class"] == {}


def test_precision_without_detections(spark):
    manifest = spark.createDataFrame([(1, R.LATE_SETTLEMENT, "BANK", "x")], "txn_id long, defect_class string, side string, detail string")
    out = spark.createDataFrame([], "txn_id long, detected_class string")
    r = score(manifest, out, out).first()
    assert (r["recall"], r["precision"]) == (0.0, 0.0)


def test_rows_order_does_not_matter(spark):
    switch = [row("S-1", 1, "U1"), row("S-2", 2, "X"), row("S-3", 3, "U3", amount=5)]
    bank = [row("B-1", 1, "U1"), row("B-2", 2, "x"), row("B-3", 3, "U3", amount=6)]
    a = outcome(spark, switch, bank)
    b = outcome(spark, list(reversed(switch)), list(reversed(bank)))
    key = lambda rows: sorted(map(lambda d: tuple(sorted(d.items(), key=lambda kv: kv[0])), rows), key=str)
    assert key(a[0]) == key(b[0]) and key(a[1]) == key(b[1])


def test_no_record_in_two_matches_or_in_both_outputs(spark):
    # Made-up ledgers with few distinct values, so that blocks and keys collide often.
    import random

    rnd = random.Random(7)
    s_rows, b_rows = [], []
    for i in range(120):
        s_rows.append(row(f"S-{i}", i, rnd.choice(["K1", "K2", "K3", None, f"s{i}"]), amount=rnd.choice([1, 2]), date=day(rnd.randint(1, 4)), counterparty=rnd.choice(["AA", "BB"])))
        b_rows.append(row(f"B-{i}", i, rnd.choice(["K1", "K4", None, f"b{i}"]), amount=rnd.choice([1, 2]), date=day(rnd.randint(1, 4)), counterparty=rnd.choice(["AA", "BB"])))
    m, e = outcome(spark, s_rows, b_rows)
    s_matched = [x["switch_record_id"] for x in m]
    b_matched = [x["bank_record_id"] for x in m]
    assert len(s_matched) == len(set(s_matched)) and len(b_matched) == len(set(b_matched))
    s_exc = {x["switch_record_id"] for x in e if x["exception_class"] != R.DUPLICATE}
    b_exc = {x["bank_record_id"] for x in e if x["exception_class"] not in (R.DUPLICATE, R.AMBIGUOUS)}
    assert not (set(s_matched) & s_exc) and not (set(b_matched) & b_exc)


def test_matches_carry_switch_values(spark):
    m, _ = outcome(spark, [row("S-1", 1, "A", status="FAILED", counterparty="SWITCH-NAME-1234X")], [row("B-1", 2, "a", counterparty="SWITCH-NAME-1234Y")])
    assert (m[0]["status"], m[0]["counterparty"], m[0]["txn_id"], m[0]["bank_txn_id"]) == ("FAILED", "SWITCH-NAME-1234X", 1, 2)


def test_as_of_defaults_to_today(spark):
    run = reconcile(ledger(spark, [row("S-1", 1, "U1", date=dt.date.today())]), ledger(spark, []))
    assert run.exceptions.select("aging_bucket").first()[0] == "0-1d"
    assert run.exceptions.where(F.col("detected_class") == R.MISSING_IN_BANK).count() == 1
