"""Named jobs over a folder of Parquet tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``switch_ledger.parquet``, ``bank_settlement.parquet``,
``defect_manifest.parquet`` and ``clean_ledger.parquet``, and returns a
DataFrame. Jobs on restated ledgers also read ``switch_updates.parquet`` and
``bank_updates.parquet``. Jobs that write (reconcile, sinks, dataset generation) write into
a fresh folder under the session's work folder (see
:func:`ledgermatch.session.new_run_dir`).

Reports are aged against :data:`REPORT_AS_OF`, pinned so that reruns give
identical exception queues.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch import streaming as stream
from ledgermatch.operators import classify, duplicates, fuzzy, inject, pairing, pseudonyms, repair, restate, scoring
from ledgermatch.operators.keyed import PAIR_COLUMNS
from ledgermatch.plans import landings, reports, trials
from ledgermatch.plans.reconcile import Reconciliation, reconcile, run_summary
from ledgermatch.plans.run import run_reconcile, run_verify
from ledgermatch.session import new_run_dir
from ledgermatch.sources import results as io
from ledgermatch.sources.ledgers import LEDGER_NAMES, normalize, read_ledger, tag_side

# Aging date of the exception queue in these jobs, pinned so that reruns give
# identical age buckets.
REPORT_AS_OF = "2026-01-05"

# Candidates listed for each contested record.
TOP_CANDIDATES = 10

# Draws per currency in the sample for auditors.
AUDIT_HITS = 200
AUDIT_SEED = 42

SWITCH_TABLE = "switch_ledger"
BANK_TABLE = "bank_settlement"
MANIFEST_TABLE = "defect_manifest"
CLEAN_TABLE = "clean_ledger"
SWITCH_UPDATES_TABLE = "switch_updates"
BANK_UPDATES_TABLE = "bank_updates"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _ledgers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_ledger(spark, table_path(data_dir, SWITCH_TABLE)),
        read_ledger(spark, table_path(data_dir, BANK_TABLE)),
    )


def _run(
    spark: SparkSession, data_dir: str, staged: bool = True, include_fuzzy: bool = True, pairs_only: bool = False
) -> Reconciliation:
    """The reconciliation of the folder's ledgers.

    Jobs whose plan reads the keyed comparison or the fuzzy resolution more
    than once get them staged as Parquet in a fresh work folder first (one
    scan and shuffle of the ledgers); single-use jobs plan straight through.
    """
    s, b = _ledgers(spark, data_dir)
    run = reconcile(s, b, as_of=REPORT_AS_OF, columns=PAIR_COLUMNS if pairs_only else None)
    if staged:
        run = run.stage(new_run_dir(spark, "stage"), include_fuzzy=include_fuzzy)
    return run


def _both_sides(switch: DataFrame, bank: DataFrame) -> DataFrame:
    return tag_side(switch, R.SWITCH).unionByName(tag_side(bank, R.BANK))


# Scans and projection -----------------------------------------------------------


def scan_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledgers' nine columns as stored (no casts), tagged with their side."""
    s = spark.read.parquet(table_path(data_dir, SWITCH_TABLE)).select(*LEDGER_NAMES)
    b = spark.read.parquet(table_path(data_dir, BANK_TABLE)).select(*LEDGER_NAMES)
    return _both_sides(s, b)


def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledgers projected and cast onto the nine ledger columns."""
    s = normalize(spark.read.parquet(table_path(data_dir, SWITCH_TABLE)))
    b = normalize(spark.read.parquet(table_path(data_dir, BANK_TABLE)))
    return _both_sides(s, b)


# Duplicates -----------------------------------------------------------------------


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with the number of rows on its side sharing its reference."""
    s, b = _ledgers(spark, data_dir)
    return (
        tag_side(duplicates.key_multiplicity(s), R.SWITCH)
        .unionByName(tag_side(duplicates.key_multiplicity(b), R.BANK))
        .select("side", "record_id", "utr", F.col("utr_count").cast("bigint"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References repeated on either side."""
    return _run(spark, data_dir, staged=False, pairs_only=True).duplicate_keys


def duplicate_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and repeated reference: minimum txn id, record id and date."""
    s, b = _ledgers(spark, data_dir)
    return duplicates.duplicate_representatives(s, R.SWITCH).unionByName(
        duplicates.duplicate_representatives(b, R.BANK)
    )


def duplicate_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One DUPLICATE exception per repeated reference group."""
    return _run(spark, data_dir, staged=False, pairs_only=True).duplicate_exceptions


def duplicate_copy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record behind each repeated reference, one row each."""
    return duplicates.duplicate_copy_records(*_ledgers(spark, data_dir))


# Exact pass -------------------------------------------------------------------------


def exact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one pairs on references seen once on each side."""
    return _run(spark, data_dir, staged=False, pairs_only=True).exact_pairs


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pairs agreeing on amount, status and date."""
    return _run(spark, data_dir, staged=False, pairs_only=True).exact_matches


def exact_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pairs that definitely disagree, classified."""
    return _run(spark, data_dir, staged=False, pairs_only=True).exact_exceptions


def exact_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left for the fuzzy pass, both sides."""
    return _both_sides(*_run(spark, data_dir, include_fuzzy=False).exact_residuals)


# Fuzzy pass -------------------------------------------------------------------------


def fuzzy_block_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of leftover rows that can match each other, with their sizes."""
    return fuzzy.block_links(*_run(spark, data_dir, include_fuzzy=False).exact_residuals)


def fuzzy_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate count of every record that has one, per side."""
    return fuzzy.candidate_counts(_run(spark, data_dir).fuzzy)


def fuzzy_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """AMBIGUOUS exceptions of the fuzzy pass."""
    return _run(spark, data_dir).fuzzy_ambiguous


def fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutually unique candidates, accepted as REFERENCE_MANGLED matches."""
    return _run(spark, data_dir).fuzzy_matches


def ambiguous_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best candidates of every AMBIGUOUS switch record, with how many there are."""
    return fuzzy.top_candidates(_run(spark, data_dir).fuzzy, TOP_CANDIDATES)


def reference_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners for unmatched leftover records, found by undoing damage to their references."""
    run = _run(spark, data_dir)
    matched = run.fuzzy_matches
    switch, bank = (
        rows.join(matched.select(F.col(f"{side}_record_id").alias("record_id")), "record_id", "left_anti")
        for side, rows in zip(("switch", "bank"), run.exact_residuals)
    )
    return repair.repair_suggestions(switch, bank)


def fuzzy_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids the fuzzy pass uses up, per side."""
    return fuzzy.fuzzy_consumed(_run(spark, data_dir).fuzzy)


def fuzzy_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no candidate after the fuzzy pass, both sides."""
    return _both_sides(*_run(spark, data_dir).fuzzy_residuals)


def fuzzy_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual rows per side in each (amount, counterparty prefix, day) block."""
    return fuzzy.block_sizes(*_run(spark, data_dir, include_fuzzy=False).exact_residuals)


# Classification and results -----------------------------------------------------------


def missing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """MISSING_IN_BANK and MISSING_IN_SWITCH exceptions."""
    return _run(spark, data_dir).missing_exceptions


def exceptions_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw exceptions of the run."""
    return _run(spark, data_dir).raw_exceptions


def exception_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of each exception class present."""
    return classify.exception_severity(_run(spark, data_dir).raw_exceptions)


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and bucket of each distinct exception settlement date."""
    return classify.exception_aging(_run(spark, data_dir).raw_exceptions, REPORT_AS_OF)


def exceptions_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exception queue."""
    return _run(spark, data_dir).exceptions


def matches_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches, exact and fuzzy."""
    return _run(spark, data_dir).matches


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of inputs and outputs and the match rate."""
    run = _run(spark, data_dir)
    return run_summary(run.input_counts, run.matches, run.exceptions).select(
        "switch_rows", "bank_rows", "match_rows", "exception_rows", "match_rate"
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output rows per non-NULL detected class."""
    run = _run(spark, data_dir)
    stacked = run.matches.select("detected_class").unionByName(run.exceptions.select("detected_class"))
    return (
        stacked.where(F.col("detected_class").isNotNull())
        .groupBy("detected_class")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("detected_class")
    )


def empty_input_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the bank file and the alarm raised when it is empty."""
    bank = spark.read.parquet(table_path(data_dir, BANK_TABLE))
    return bank.agg(F.count(F.lit(1)).alias("bank_rows")).select(
        "bank_rows", F.when(F.col("bank_rows") == 0, F.lit(R.BANK_INPUT_EMPTY)).alias("file_level_alarm")
    )


# Whole runs and sinks ---------------------------------------------------------------


def _reconciled_run_dir(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    out = new_run_dir(spark, job)
    summary = run_reconcile(
        spark, table_path(data_dir, SWITCH_TABLE), table_path(data_dir, BANK_TABLE), out, as_of=REPORT_AS_OF
    )
    return out, summary


def reconcile_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, write matches, exceptions and summary; return the summary."""
    _, summary = _reconciled_run_dir(spark, data_dir, "reconcile")
    return summary


def verify_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, then score the written outputs against the manifest; return the report."""
    out, _ = _reconciled_run_dir(spark, data_dir, "verify")
    return run_verify(spark, table_path(data_dir, MANIFEST_TABLE), out, check=False).report


def sink_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matches and exceptions, read them back and count rows per output."""
    out = new_run_dir(spark, "results")
    run = reconcile(*_ledgers(spark, data_dir), as_of=REPORT_AS_OF).stage(io.output_path(out, io.STAGE))
    io.sink_results(run.matches, run.exceptions, out)
    matches, exceptions = io.read_results(spark, out)
    return (
        matches.select(F.lit(io.MATCHES).alias("output"))
        .unionByName(exceptions.select(F.lit(io.EXCEPTIONS).alias("output")))
        .groupBy("output")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sink_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary and verification report as JSON; return the summary read back."""
    out, summary = _reconciled_run_dir(spark, data_dir, "reports")
    run_verify(spark, table_path(data_dir, MANIFEST_TABLE), out, check=False)
    return summary


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest and the written outputs, reduced to (source, txn_id, class)."""
    out, _ = _reconciled_run_dir(spark, data_dir, "scan")
    manifest = spark.read.parquet(table_path(data_dir, MANIFEST_TABLE))
    matches, exceptions = io.read_results(spark, out)
    return (
        manifest.select(F.lit("manifest").alias("source"), "txn_id", F.col("defect_class").alias("class"))
        .unionByName(matches.select(F.lit("matches").alias("source"), "txn_id", F.col("detected_class").alias("class")))
        .unionByName(
            exceptions.select(F.lit("exceptions").alias("source"), "txn_id", F.col("detected_class").alias("class"))
        )
    )


# Scoring --------------------------------------------------------------------------------


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, MANIFEST_TABLE))


def _detected(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return scoring.detected_defects(run.matches, run.exceptions)


def expected_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled (txn_id, class) pairs."""
    return scoring.expected_defects(_manifest(spark, data_dir))


def detected_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct detected (txn_id, class) pairs of the run."""
    return _detected(spark, data_dir)


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected, actual, true and false positives per class."""
    return scoring.class_confusion(scoring.expected_defects(_manifest(spark, data_dir)), _detected(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision per class."""
    return scoring.class_precision_recall(class_confusion(spark, data_dir))


def verification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every labelled defect was found and nothing else."""
    return scoring.verification_gate(class_precision_recall(spark, data_dir))


def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled class against detected class, counted in transactions."""
    return scoring.class_confusion_matrix(
        scoring.expected_defects(_manifest(spark, data_dir)), _detected(spark, data_dir)
    )


# Labelled defect injection ----------------------------------------------------------

# Seed of the injection jobs.
INJECTION_SEED = 42


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CLEAN_TABLE)).select(*inject.CLEAN_COLUMNS)


def _assigned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    quotas = inject.defect_quotas(clean.count())
    return inject.split_views(inject.assign_defects(clean, quotas, INJECTION_SEED))


def synthesize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """A synthetic clean ledger as large as the trusted ledger."""
    return inject.synthesize_ledger(spark, _clean(spark, data_dir).count(), INJECTION_SEED)


def assign_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trusted ledger with seeded, disjoint defect classes at default rates."""
    clean = _clean(spark, data_dir)
    return inject.assign_defects(clean, inject.defect_quotas(clean.count()), INJECTION_SEED)


def split_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch and bank views of the trusted ledger, no defects."""
    return inject.split_views(_clean(spark, data_dir))


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with missing-row defects applied."""
    return inject.inject_missing(_assigned_views(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with duplicate copies added."""
    return inject.inject_duplicates(_assigned_views(spark, data_dir), INJECTION_SEED)


def inject_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with bank amounts raised for amount-mismatch transactions."""
    return inject.inject_amount_mismatch(_assigned_views(spark, data_dir))


def inject_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with switch statuses set to FAILED for status-mismatch transactions."""
    return inject.inject_status_mismatch(_assigned_views(spark, data_dir))


def inject_late_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with bank dates moved for late-settlement transactions."""
    return inject.inject_late_settlement(_assigned_views(spark, data_dir))


def inject_mangled_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with bank references damaged for mangled-reference transactions."""
    return inject.inject_mangled_reference(_assigned_views(spark, data_dir))


def build_defect_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the defects injected into the trusted ledger."""
    clean = _clean(spark, data_dir)
    assigned = inject.assign_defects(clean, inject.defect_quotas(clean.count()), INJECTION_SEED)
    labels, _ = inject.defect_manifest(assigned, INJECTION_SEED)
    return labels


def _generate_and_write(spark: SparkSession, data_dir: str, job: str) -> tuple[inject.LabelledLedgers, dict[str, str]]:
    out = new_run_dir(spark, job)
    labelled = inject.generate_labelled(
        spark, _clean(spark, data_dir), seed=INJECTION_SEED, stage_dir=f"{out}/assigned"
    )
    paths = inject.write_dataset(labelled, f"{out}/input", f"{out}/oracle")
    return labelled, paths


def generate_labelled_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write damaged views and labels of the trusted ledger; return counts per class."""
    labelled, paths = _generate_and_write(spark, data_dir, "generate")
    return inject.class_counts(spark, spark.read.parquet(paths["manifest"]))


def sink_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled dataset, read it back and check each part is key-sorted."""
    _, paths = _generate_and_write(spark, data_dir, "dataset")
    checks = [
        inject.sorted_in_files(spark, paths["switch"], ["record_id"]).select(F.lit("switch").alias("dataset"), "*"),
        inject.sorted_in_files(spark, paths["bank"], ["record_id"]).select(F.lit("bank").alias("dataset"), "*"),
        inject.sorted_in_files(spark, paths["manifest"], ["txn_id", "defect_class"]).select(
            F.lit("manifest").alias("dataset"), "*"
        ),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def demo_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into the trusted ledger, reconcile the damaged views and
    score the detections: per-class recall and precision of the round trip."""
    _, paths = _generate_and_write(spark, data_dir, "demo")
    out = paths["switch"].rsplit("/", 2)[0] + "/output"
    run_reconcile(spark, paths["switch"], paths["bank"], out, as_of=REPORT_AS_OF)
    return run_verify(spark, paths["manifest"], out, check=False).metrics


# Operational reports ---------------------------------------------------------------------


def exception_backlog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception queue size per class, severity and age bucket."""
    return reports.exception_backlog_summary(_run(spark, data_dir).exceptions)


def daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of switch rows matched, per switch settlement day."""
    s, _ = _ledgers(spark, data_dir)
    return reports.daily_match_rate(s, _run(spark, data_dir).matches)


def missing_value_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total amount of missing records per class and currency."""
    return reports.missing_value_by_currency(_run(spark, data_dir))


def currency_disagreeing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose sides carry different currencies."""
    return reports.currency_disagreeing_matches(_run(spark, data_dir))


def settlement_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of settlement-day differences over exact pairs."""
    return reports.settlement_lag_histogram(_run(spark, data_dir, staged=False, pairs_only=True).exact_pairs)


def match_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records matched twice or both matched and excepted (all zero when sound)."""
    run = _run(spark, data_dir)
    return reports.match_integrity_check(run.matches, run.exceptions)


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every ledger record: matched, excepted (by class) or unreported."""
    s, b = _ledgers(spark, data_dir)
    run = _run(spark, data_dir)
    return reports.record_outcomes(s, b, run.matches, run.exceptions)


def top_counterparties_by_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty switch counterparties named in the most exceptions."""
    s, _ = _ledgers(spark, data_dir)
    return reports.top_counterparties_by_exceptions(s, _run(spark, data_dir).exceptions)


# Continuous and daily reconciliation -------------------------------------------------------

def streaming_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the switch ledger's files against the bank table; return the final matches."""
    out = new_run_dir(spark, "stream")
    matches, _ = stream.streaming_reconcile(
        spark, table_path(data_dir, SWITCH_TABLE), table_path(data_dir, BANK_TABLE), out, as_of=REPORT_AS_OF
    )
    return matches


def incremental_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both ledgers by settlement date, a month at a time, and return the
    standing tables' sizes after each landing. Undated rows come first."""
    s, b = _ledgers(spark, data_dir)
    month = F.coalesce(F.date_trunc("month", "settlement_date").cast("date").cast("string"), F.lit("0001-01-01"))
    s, b = s.withColumn("month", month), b.withColumn("month", month)
    # One row per month of the period, whatever its number of records.
    months = [r[0] for r in s.select("month").union(b.select("month")).distinct().orderBy("month").collect()]
    daily = stream.DailyReconciler(new_run_dir(spark, "daily"), as_of=REPORT_AS_OF)
    previous = None
    for landed in months or [REPORT_AS_OF]:
        daily.land(spark, landed, s.where(F.col("month") == landed), b.where(F.col("month") == landed), previous)
        previous = landed
    return daily.landing_summary(spark)


def match_value_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows and money per match reason (exact or fuzzy rescue)."""
    return reports.match_value_by_reason(_run(spark, data_dir).matches)


def ledger_balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between the ledgers' money totals, per currency and outcome."""
    return reports.ledger_balance_bridge(*_ledgers(spark, data_dir), record_outcomes(spark, data_dir))


def counterparty_residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leftover rows, candidates and accepted pairs per counterparty prefix."""
    return reports.counterparty_residual_profile(_run(spark, data_dir))


def amount_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a charge, rounding or a wrong minor unit explains each amount mismatch."""
    return reports.amount_mismatch_causes(_run(spark, data_dir, staged=False, pairs_only=True).exact_pairs)


def settlement_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow waits for the bank's settlement, per counterparty."""
    return reports.settlement_lag_percentiles(_run(spark, data_dir, staged=False).keyed)


def match_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each counterparty's match rate changed most."""
    s, _ = _ledgers(spark, data_dir)
    return reports.match_rate_breaks(s, _run(spark, data_dir).matches)


def contested_block_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested one-to-one partners for records with contested candidates."""
    return pairing.suggest_pairs(_run(spark, data_dir).fuzzy)


def funds_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that the switch has settled but the bank has not, per day and currency."""
    return reports.funds_in_transit(_run(spark, data_dir), REPORT_AS_OF)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches for auditors to check by hand, drawn at random by their money."""
    return reports.audit_sample(reports.matched_rows(_run(spark, data_dir)), AUDIT_HITS, AUDIT_SEED)


def counterparty_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different names under which the ledgers know one counterparty."""
    pairs = _run(spark, data_dir, staged=False, pairs_only=True).exact_pairs
    return reports.counterparty_directory(*_ledgers(spark, data_dir), pairs)


def shareable_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both ledgers and the labels under pseudonyms, and return the ledgers' rows.

    The key is new for each run and is kept nowhere. To get the same pseudonyms
    again, call :mod:`ledgermatch.operators.pseudonyms` with a key of your own.
    """
    key, out = secrets.token_bytes(32), new_run_dir(spark, "shareable")
    pseudonyms.hide_labels(_manifest(spark, data_dir), key).write.parquet(f"{out}/labels/{MANIFEST_TABLE}")
    hidden = []
    for name, ledger in zip((SWITCH_TABLE, BANK_TABLE), _ledgers(spark, data_dir)):
        path = f"{out}/ledgers/{name}"
        io.write_table(pseudonyms.hide_ledger(ledger, key), path)
        hidden.append(read_ledger(spark, path))
    return _both_sides(*hidden)


# Trials of the matching rules -----------------------------------------------------------------

TRIED_PREFIX_LENGTHS = (8, 16, 32)
TRIED_DATE_BANDS = (0, 1, 2, 3)
TRIED_RATES_PER_MILLE = (5, 10, 20, 50, 100)


def fuzzy_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision per class under other prefix lengths and date bands."""
    run = _run(spark, data_dir, include_fuzzy=False)
    return trials.compare_fuzzy_rules(run, _manifest(spark, data_dir), TRIED_PREFIX_LENGTHS, TRIED_DATE_BANDS)


def defect_rate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision per class when a trusted ledger is damaged at rising rates."""
    stage_dir = new_run_dir(spark, "rates")
    return trials.score_defect_rates(_clean(spark, data_dir), TRIED_RATES_PER_MILLE, INJECTION_SEED, stage_dir)


# Restated ledgers ---------------------------------------------------------------------------


def restate_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both ledgers with later deliveries merged in, and return their rows.

    Each goes to its own folder. Its files hold the nine ledger columns; the
    delivery day of a row's version is in the name of the folder around them.
    """
    out, sides = new_run_dir(spark, "restated"), []
    updates = (SWITCH_UPDATES_TABLE, BANK_UPDATES_TABLE)
    for side, ledger, table in zip((R.SWITCH, R.BANK), _ledgers(spark, data_dir), updates):
        restated = restate.restate(ledger, spark.read.parquet(table_path(data_dir, table)))
        path = f"{out}/{side.lower()}"
        restated.write.partitionBy("delivered_on").parquet(path)
        sides.append(tag_side(spark.read.schema(restated.schema).parquet(path), side))
    return sides[0].unionByName(sides[1])


def exception_queue_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceptions opened, closed and still open once later deliveries are merged in."""
    restated = restate_ledgers(spark, data_dir)
    later = reconcile(*(restated.where(F.col("side") == x).select(*LEDGER_NAMES) for x in (R.SWITCH, R.BANK)), REPORT_AS_OF)
    later = later.stage(new_run_dir(spark, "stage"))
    return reports.exception_queue_delta(_run(spark, data_dir).exceptions, later.exceptions)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [(R.SWITCH, SWITCH_UPDATES_TABLE), (R.BANK, BANK_UPDATES_TABLE)]
    switch, bank = (tag_side(spark.read.parquet(table_path(data_dir, name)), side) for side, name in tables)
    return switch.unionByName(bank)


def late_match_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that records stayed open until a later delivery matched them, by the class they had."""
    leftovers = _both_sides(*_run(spark, data_dir, include_fuzzy=False).exact_residuals)
    outcomes = landings.outcomes_by_landing(
        _both_sides(*_ledgers(spark, data_dir)), _updates(spark, data_dir), leftovers, REPORT_AS_OF, new_run_dir(spark, "lag")
    )
    return landings.late_match_lag(outcomes)


def streaming_ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream later deliveries into the results of both ledgers; return the exceptions that stand."""
    ledgers, updates = (
        tuple(table_path(data_dir, name) for name in names)
        for names in ((SWITCH_TABLE, BANK_TABLE), (SWITCH_UPDATES_TABLE, BANK_UPDATES_TABLE))
    )
    _, exceptions = stream.stream_corrections(spark, ledgers, updates, new_run_dir(spark, "corrections"), as_of=REPORT_AS_OF)
    return exceptions
