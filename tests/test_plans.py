"""Physical plans: no cartesian products or Python workers, pruned scans,
and no shuffle between the reference grouping and the keyed join."""

from __future__ import annotations

import re

from ledgermatch.operators.keyed import keyed_comparison
from ledgermatch.plans import jobs
from ledgermatch.sources.ledgers import read_ledger
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_jobs_have_no_cartesian_product_or_python(spark):
    folder = data_dir("sf0.001")
    for name in ["exceptions_final", "matches_final", "fuzzy_block_links", "class_confusion", "record_outcomes", "assign_defects"]:
        text = plan_text(getattr(jobs, name)(spark, folder))
        for bad in FORBIDDEN:
            assert bad not in text, (name, bad)


def test_keyed_join_reuses_the_grouping_partitioning(spark):
    folder = data_dir("sf0.001")
    s = read_ledger(spark, folder + "/switch_ledger.parquet")
    b = read_ledger(spark, folder + "/bank_settlement.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(keyed_comparison(s, b))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2


def test_scans_read_only_needed_columns(spark):
    df = jobs.settlement_lag_histogram(spark, data_dir("sf0.001"))
    scans = [n for n in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in n]
    assert len(scans) == 2
    for line in scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert "txn_time" not in read and "currency" not in read


def test_ledger_filters_reach_the_scan(spark):
    s = read_ledger(spark, data_dir("sf0.001") + "/switch_ledger.parquet")
    text = plan_text(s.where("utr = 'X'"))
    assert "PushedFilters: [IsNotNull(utr), EqualTo(utr,X)]" in text
