"""Hot keys: one reference holding a third of a side's rows, and one fuzzy block
holding most residual rows.

All ledgers here are made up for the test.
"""

from __future__ import annotations

import pytest

from ledgermatch.operators.keyed import key_groups
from ledgermatch.plans import jobs
from ledgermatch.session import new_run_dir
from tests.conftest import day, ledger, row


@pytest.fixture(scope="module")
def hot_folder(spark):
    switch, bank = [], []
    # A hot reference: a third of the switch rows share one utr (with exact re-deliveries).
    for i in range(120):
        switch.append(row(f"S-HOT-{i % 90}", 10_000 + i, "HOT-REF", amount=500 + i % 3))
    bank.append(row("B-HOT", 10_000, "HOT-REF", amount=500))
    # Clean exact pairs.
    for i in range(120):
        switch.append(row(f"S-{i:04d}", i, f"UTR{i:04d}", amount=1000 + i, counterparty=f"SHOP {i:04d} LTD"))
        bank.append(row(f"B-{i:04d}", i, f"UTR{i:04d}", amount=1000 + i, counterparty=f"SHOP {i:04d} LTD"))
    # A hot fuzzy block: many mangled references at one plan amount, one
    # aggregator name and three neighbouring days.
    for i in range(100):
        switch.append(row(f"S-AGG-{i:03d}", 20_000 + i, f"AGG{i:05d}", amount=19900, counterparty="AGGREGATOR PAYMENTS INDIA", date=day(2 + i % 3)))
    for i in range(80):
        bank.append(row(f"B-AGG-{i:03d}", 20_000 + i, f"agg{i:05d}", amount=19900, counterparty="AGGREGATOR PAYMENTS INDIA A/C", date=day(2 + i % 4)))
    # Odd rows: NULL references, amounts, names and dates.
    switch += [row("S-N1", 1, None), row("S-N2", 2, None, amount=None), row("S-N3", 3, "N3", counterparty=None)]
    bank += [row("B-N1", 4, None, date=None), row("B-N3", 5, "N3", status=None)]
    base = new_run_dir(spark, "test-skew")
    ledger(spark, switch).repartition(3).write.parquet(f"{base}/switch_ledger.parquet")
    ledger(spark, bank).repartition(3).write.parquet(f"{base}/bank_settlement.parquet")
    return base


def test_hot_reference_is_one_duplicate_with_all_its_records(spark, hot_folder):
    found = [r for r in jobs.duplicate_exceptions(spark, hot_folder).collect() if r["switch_record_id"] == "S-HOT-0"]
    assert len(found) == 1
    records = jobs.duplicate_copy_records(spark, hot_folder).where("utr = 'HOT-REF' and side = 'SWITCH'").collect()
    assert len(records) == 90 and sum(r["copies"] for r in records) == 120
    assert {r["reference_rows"] for r in records} == {120}


def test_block_links_count_the_candidates_of_all_records(spark, hot_folder):
    pairs = jobs.fuzzy_block_links(spark, hot_folder).selectExpr("sum(switch_rows * bank_rows) AS n").first()["n"]
    counts = jobs.fuzzy_candidate_counts(spark, hot_folder).collect()
    assert pairs > 0 and sum(r["candidate_count"] for r in counts) == 2 * pairs


def test_grouping_comes_before_the_shuffle_for_one_file_and_for_many(spark, hot_folder):
    switch = spark.read.parquet(f"{hot_folder}/switch_ledger.parquet")
    base = new_run_dir(spark, "files")
    for files in (1, 40):
        switch.repartition(files).write.parquet(f"{base}/{files}")
        plan = key_groups(spark.read.parquet(f"{base}/{files}"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "partial_count" in plan.split("Exchange")[1]


def test_hot_block_is_resolved_without_pairs(spark, hot_folder):
    counts = {r["record_id"]: r["candidate_count"] for r in jobs.fuzzy_candidate_counts(spark, hot_folder).collect()}
    # Each aggregator switch row sees the bank rows of its own and neighbouring days.
    assert max(counts.values()) > 40
    text = jobs.exceptions_final(spark, hot_folder)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
