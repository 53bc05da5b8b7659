"""Streaming and day-by-day reconciliation end where the batch run ends."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.plans import jobs
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.session import new_run_dir
from ledgermatch.sources.ledgers import read_ledger
from ledgermatch.streaming import DailyReconciler, streaming_reconcile
from tests.conftest import data_dir, day, ledger, row


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def split_switch_files(spark, folder, parts):
    """Write the switch ledger as ``parts`` files by settlement-day ranges (NULL dates in the first)."""
    switch = read_ledger(spark, data_dir("odd") + "/switch_ledger.parquet")
    days = F.coalesce(F.datediff("settlement_date", F.lit("2025-10-01")), F.lit(0))
    bucket = F.least(F.greatest(F.floor(days / 30), F.lit(0)), F.lit(parts - 1))
    tagged = switch.withColumn("_part", bucket.cast("int"))
    for p in range(parts):
        (
            tagged.where(F.col("_part") == p).drop("_part").coalesce(1)
            .write.mode("overwrite").parquet(f"{folder}/staging-{p}")
        )
    return switch


def land(spark, folder, p, target):
    """Move one prepared part into the watched folder as a new file."""
    spark.read.parquet(f"{folder}/staging-{p}").coalesce(1).write.mode("append").parquet(target)


def test_stream_of_files_ends_with_the_batch_result(spark):
    base = new_run_dir(spark, "test-stream")
    switch = split_switch_files(spark, base, 4)
    watched = f"{base}/incoming"
    bank_path = data_dir("odd") + "/bank_settlement.parquet"
    bank = read_ledger(spark, bank_path)
    batch = reconcile(switch, bank, as_of="2026-01-05")
    out = f"{base}/out"
    land(spark, base, 0, watched)
    land(spark, base, 1, watched)
    streaming_reconcile(spark, watched, bank_path, out, max_files_per_trigger=1, as_of="2026-01-05")
    # Stop, more files land, restart on the same output folder.
    land(spark, base, 2, watched)
    land(spark, base, 3, watched)
    matches, exceptions = streaming_reconcile(
        spark, watched, bank_path, out, max_files_per_trigger=1, as_of="2026-01-05"
    )
    assert bag(matches) == bag(batch.matches)
    assert bag(exceptions) == bag(batch.exceptions)
    staged = spark.read.parquet(f"{out}/staged_switch")
    assert staged.count() == switch.count()


def test_stream_reads_tables_kept_as_a_file_or_as_a_folder(spark):
    base = new_run_dir(spark, "test-stream")
    for name in ("switch_ledger", "bank_settlement"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    want = bag(jobs.matches_final(spark, base))
    assert want and bag(jobs.streaming_reconcile(spark, base)) == want
    assert bag(jobs.streaming_reconcile(spark, data_dir("sf0.001"))) == want


def test_stream_without_files_leaves_every_bank_record_open(spark):
    base = new_run_dir(spark, "test-stream")
    ledger(spark, []).write.parquet(f"{base}/switch")
    ledger(spark, [row("B-1", 1, "U1")]).write.parquet(f"{base}/bank")
    matches, exceptions = streaming_reconcile(spark, f"{base}/switch", f"{base}/bank", f"{base}/out")
    assert matches.count() == 0 and exceptions.first()["exception_class"] == R.MISSING_IN_SWITCH


def landed(spark, landings):
    """The reconciler after landing pairs of switch and bank rows, and the last day."""
    daily = DailyReconciler(new_run_dir(spark, "test-daily"), as_of="2024-01-05")
    previous = None
    for n, (switch, bank) in enumerate(landings, 1):
        daily.land(spark, f"2024-01-{n:02d}", ledger(spark, switch), ledger(spark, bank), previous)
        previous = f"2024-01-{n:02d}"
    return daily, previous


def test_late_exact_partner_replaces_a_fuzzy_match(spark):
    first = ([row("S-1", 1, "U1")], [row("B-9", 9, "OTHER")])
    daily, day_1 = landed(spark, [first])
    assert daily.matches(spark, day_1).first()["bank_record_id"] == "B-9"
    daily, day_2 = landed(spark, [first, ([], [row("B-1", 1, "U1", date=day(2))])])
    assert daily.matches(spark, day_2).count() == 0
    found = {r["exception_class"]: r["bank_record_id"] for r in daily.exceptions(spark, day_2).collect()}
    assert found == {R.LATE_SETTLEMENT: "B-1", R.MISSING_IN_SWITCH: "B-9"}


def test_late_copy_makes_a_match_a_duplicate(spark):
    daily, last = landed(spark, [([row("S-1", 1, "U1")], [row("B-1", 1, "U1")]), ([], [row("B-1-DUP", 1, "U1")])])
    assert daily.matches(spark, last).count() == 0
    assert [r["exception_class"] for r in daily.exceptions(spark, last).collect()] == [R.DUPLICATE]


def test_landing_writes_only_what_it_changes(spark):
    pair = lambda n: ([row(f"S-{n}", n, f"U{n}", amount=n)], [row(f"B-{n}", n, f"U{n}", amount=n)])
    daily, last = landed(spark, [pair(1), pair(2), ([], [row("B-1-DUP", 1, "U1", amount=1)])])
    written = spark.read.parquet(f"{daily.root}/matches").select(F.dayofmonth("landed_on"), "switch_record_id")
    assert bag(written) == {(1, "S-1"): 1, (2, "S-2"): 1}
    standing = [{r["switch_record_id"] for r in daily.matches(spark, f"2024-01-0{n}").collect()} for n in (1, 2, 3)]
    assert standing == [{"S-1"}, {"S-1", "S-2"}, {"S-2"}]
    sizes = {r["landed_on"].day: (r["match_rows"], r["exception_rows"]) for r in daily.landing_summary(spark).collect()}
    assert sizes == {1: (1, 0), 2: (2, 0), 3: (1, 1)}


def test_landing_again_replaces_what_it_wrote(spark):
    daily, last = landed(spark, [([row("S-1", 1, "U1")], [row("B-1", 1, "U1")])])
    daily.land(spark, last, ledger(spark, []), ledger(spark, []), None)
    assert daily.matches(spark, last).count() == daily.exceptions(spark, last).count() == 0


def test_all_landings_end_with_the_batch_result(spark):
    s, b = (read_ledger(spark, f"{data_dir('odd')}/{n}.parquet") for n in ("switch_ledger", "bank_settlement"))
    daily, previous = DailyReconciler(new_run_dir(spark, "test-daily"), as_of="2026-01-05"), None
    part = F.pmod(F.hash("record_id"), F.lit(3))
    for n in range(3):
        daily.land(spark, f"2026-01-0{n + 1}", s.where(part == n), b.where(part == n), previous)
        previous = f"2026-01-0{n + 1}"
    batch = reconcile(s, b, as_of="2026-01-05")
    assert bag(daily.matches(spark, previous)) == bag(batch.matches)
    assert bag(daily.exceptions(spark, previous)) == bag(batch.exceptions)
    sizes = daily.landing_summary(spark).orderBy("landed_on").collect()
    assert len(sizes) == 3 and sizes[-1]["match_rows"] == batch.matches.count()
