"""Whole runs that read inputs and write outputs: reconcile, then verify."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermatch import rules as R
from ledgermatch.operators import scoring
from ledgermatch.plans.reconcile import reconcile, run_summary
from ledgermatch.session import path_exists
from ledgermatch.sources import results as io
from ledgermatch.sources.ledgers import scan_ledgers


class VerificationFailed(AssertionError):
    """Raised by :func:`run_verify` when the gate fails."""


def run_reconcile(
    spark: SparkSession,
    switch_path: str,
    bank_path: str,
    out_dir: str,
    as_of: str | _dt.date | None = None,
    rules: R.MatchRules = R.MatchRules(),
) -> DataFrame:
    """Reconcile two ledger files and write matches, exceptions and the summary.

    Both files must exist (a zero-row file is fine). The two shared
    intermediates are staged under ``<out_dir>/_stage`` (see
    :meth:`Reconciliation.stage`), so the ledgers are read and shuffled once.
    A previous summary and verification report are emptied before anything is
    written, and the new summary comes last, so a summary row always marks a
    complete run. Matches and exceptions replace the previous contents of their
    folders. Returns the summary as read back.
    """
    switch, bank = scan_ledgers(spark, switch_path, bank_path)
    for name, schema in ((io.SUMMARY, io.SUMMARY_SCHEMA), (io.VERIFICATION, scoring.REPORT_SCHEMA)):
        if path_exists(spark, io.output_path(out_dir, name)):
            io.clear_report(spark, io.output_path(out_dir, name), schema)
    run = reconcile(switch, bank, as_of, rules).stage(io.output_path(out_dir, io.STAGE))
    io.sink_results(run.matches, run.exceptions, out_dir)
    matches, exceptions = io.read_results(spark, out_dir)
    summary = run_summary(run.input_counts, matches, exceptions)
    io.write_report(summary, io.output_path(out_dir, io.SUMMARY))
    return io.read_report(spark, io.output_path(out_dir, io.SUMMARY), io.SUMMARY_SCHEMA)


@dataclass
class Verification:
    """Scoring of one run: per-class metrics, the report row, and the verdict."""

    metrics: DataFrame
    report: DataFrame
    passes: bool


def score(manifest: DataFrame, matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per-class metrics of the detections in two outputs against the labels."""
    confusion = scoring.class_confusion(scoring.expected_defects(manifest), scoring.detected_defects(matches, exceptions))
    return scoring.class_precision_recall(confusion)


def run_verify(spark: SparkSession, manifest_path: str, out_dir: str, check: bool = True) -> Verification:
    """Score a written run against a defect manifest and write the report.

    The manifest and both outputs must exist. A failing gate raises
    :class:`VerificationFailed` after the report is written, unless ``check`` is
    False.
    """
    manifest = spark.read.parquet(manifest_path)
    matches, exceptions = io.read_results(spark, out_dir)
    metrics = score(manifest, matches, exceptions)
    path = io.output_path(out_dir, io.VERIFICATION)
    io.write_report(scoring.verification_report(metrics), path)
    report = io.read_report(spark, path, scoring.REPORT_SCHEMA)
    passes = bool(report.first()["passes"])
    if check and not passes:
        raise VerificationFailed(f"verification failed; report in {path}")
    return Verification(metrics, report, passes)
