"""Whole runs through files: reconcile, verify, reports and the dataset sink.

Ledger rows built here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os

import pytest

from ledgermatch import rules as R
from ledgermatch.operators import inject
from ledgermatch.plans.run import VerificationFailed, run_reconcile, run_verify
from ledgermatch.session import new_run_dir
from ledgermatch.sources import results as io
from ledgermatch.sources.ledgers import LEDGER_SCHEMA
from tests.conftest import data_dir, day, ledger, row


def write_ledgers(spark, folder, switch_rows, bank_rows):
    ledger(spark, switch_rows).write.mode("overwrite").parquet(f"{folder}/switch")
    ledger(spark, bank_rows).write.mode("overwrite").parquet(f"{folder}/bank")
    return f"{folder}/switch", f"{folder}/bank"


def test_reconcile_writes_outputs_and_summary_with_explicit_null(spark):
    base = new_run_dir(spark, "test-run")
    s, b = write_ledgers(spark, base, [row("S-1", 1, "U1"), row("S-2", 2, "U2")], [row("B-1", 1, "U1")])
    out = f"{base}/out"
    summary = run_reconcile(spark, s, b, out, as_of="2024-01-05").first()
    assert (summary["switch_rows"], summary["match_rows"], summary["exception_rows"]) == (2, 1, 1)
    text = "".join(open(p).read() for p in glob.glob(f"{out}/summary/*.json"))
    doc = json.loads(text)
    assert "file_level_alarm" in doc and doc["file_level_alarm"] is None
    assert list(doc["per_class_counts"]) == sorted(doc["per_class_counts"])
    matches, exceptions = io.read_results(spark, out)
    assert matches.count() == 1 and exceptions.count() == 1
    assert glob.glob(f"{out}/matches/*.zst*.parquet") or glob.glob(f"{out}/matches/*.parquet")


def test_rerun_replaces_outputs_and_clears_the_old_report(spark):
    base = new_run_dir(spark, "test-rerun")
    s, b = write_ledgers(spark, base, [row("S-1", 1, "U1")], [row("B-1", 1, "U1")])
    manifest = spark.createDataFrame([(1, R.LATE_SETTLEMENT, "BANK", "x")], "txn_id long, defect_class string, side string, detail string")
    manifest.write.parquet(f"{base}/manifest")
    out = f"{base}/out"
    run_reconcile(spark, s, b, out, as_of="2024-01-05")
    v = run_verify(spark, f"{base}/manifest", out, check=False)
    assert v.passes is False
    with pytest.raises(VerificationFailed):
        run_verify(spark, f"{base}/manifest", out)
    s2, b2 = write_ledgers(spark, f"{base}/again", [row("S-1", 1, "U1")], [row("B-1", 1, "U1", date=day(2))])
    run_reconcile(spark, s2, b2, out, as_of="2024-01-05")
    assert spark.read.schema(io.REPORT_SCHEMA).json(f"{out}/verification").count() == 0
    matches, exceptions = io.read_results(spark, out)
    assert matches.count() == 0 and exceptions.count() == 1
    assert run_verify(spark, f"{base}/manifest", out).passes is True


def test_run_that_stops_half_way_leaves_no_summary(spark, monkeypatch):
    base = new_run_dir(spark, "test-half")
    s, b = write_ledgers(spark, base, [row("S-1", 1, "U1")], [row("B-1", 1, "U1")])
    run_reconcile(spark, s, b, f"{base}/out")

    def stop(*_):
        raise OSError("disk full")

    monkeypatch.setattr(io, "sink_results", stop)
    with pytest.raises(OSError):
        run_reconcile(spark, s, b, f"{base}/out")
    assert io.read_report(spark, f"{base}/out/summary", io.SUMMARY_SCHEMA).count() == 0


def test_absent_inputs_fail(spark):
    base = new_run_dir(spark, "test-absent")
    s, _ = write_ledgers(spark, base, [row("S-1", 1, "U1")], [])
    with pytest.raises(Exception):
        run_reconcile(spark, s, f"{base}/no-such-bank", f"{base}/out")
    with pytest.raises(Exception):
        run_verify(spark, f"{base}/no-such-manifest", f"{base}/out")


def test_zero_row_bank_file_is_valid_and_alarms(spark):
    base = new_run_dir(spark, "test-empty")
    s, b = write_ledgers(spark, base, [row("S-1", 1, "U1")], [])
    summary = run_reconcile(spark, s, b, f"{base}/out", as_of="2024-01-05").first()
    assert summary["file_level_alarm"] == R.BANK_INPUT_EMPTY
    assert summary["per_class_counts"] == {R.MISSING_IN_BANK: 1}


def test_dataset_sink_writes_sorted_parts(spark):
    clean = inject.synthesize_ledger(spark, 3000, 11).repartition(7)
    lab = inject.generate_labelled(spark, clean, seed=11)
    base = new_run_dir(spark, "test-dataset")
    paths = inject.write_dataset(lab, f"{base}/input", f"{base}/oracle")
    assert os.path.dirname(paths["manifest"]) != os.path.dirname(paths["switch"])
    for name, keys in (("switch", ["record_id"]), ("bank", ["record_id"]), ("manifest", ["txn_id", "defect_class"])):
        check = inject.sorted_in_files(spark, paths[name], keys).first()
        assert check["sorted"] is True
    assert inject.sorted_in_files(spark, paths["manifest"], ["txn_id", "defect_class"]).first()["rows"] == 7 * 15


def test_sorted_check_detects_disorder(spark):
    base = new_run_dir(spark, "test-unsorted")
    spark.createDataFrame([(3,), (1,), (2,)], "k long").coalesce(1).write.parquet(f"{base}/t")
    assert inject.sorted_in_files(spark, f"{base}/t", ["k"]).first()["sorted"] is False


def test_round_trip_on_trusted_ledger_table(spark):
    clean = spark.read.parquet(data_dir("odd") + "/clean_ledger.parquet").select(*inject.CLEAN_COLUMNS)
    lab = inject.generate_labelled(spark, clean, seed=42)
    from ledgermatch.plans.reconcile import reconcile
    from ledgermatch.plans.run import score

    run = reconcile(lab.switch, lab.bank, as_of="2026-01-05")
    metrics = {r["defect_class"]: r for r in score(lab.manifest, run.matches, run.exceptions).collect()}
    # Detections the labels cannot explain come from the table's own statuses
    # (a FAILED status in the trusted ledger leaves no visible change).
    for cls in (R.MISSING_IN_BANK, R.MISSING_IN_SWITCH, R.DUPLICATE, R.AMOUNT_MISMATCH, R.LATE_SETTLEMENT):
        assert metrics[cls]["recall"] == 1.0, cls
    assert metrics[R.STATUS_MISMATCH]["precision"] == 1.0


def test_ledger_schema_is_nullable():
    assert all(f.nullable for f in LEDGER_SCHEMA.fields)
