"""Results under streamed corrections end where a run over the restated ledgers ends."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ledgermatch.operators.restate import restate
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.session import new_run_dir
from ledgermatch.sources.ledgers import read_ledger
from ledgermatch.streaming import stream_corrections
from tests.conftest import data_dir

AS_OF = "2026-01-05"


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_files_in_any_order_and_a_restart_end_with_the_batch_result(spark):
    base, tables = new_run_dir(spark, "test-corrections"), data_dir("odd")
    ledgers = [f"{tables}/{name}.parquet" for name in ("switch_ledger", "bank_settlement")]
    updates = [spark.read.parquet(f"{tables}/{name}_updates.parquet") for name in ("switch", "bank")]
    watched = [f"{base}/switch", f"{base}/bank"]

    def land(part):
        """Later deliveries come first: parts count back from the last day."""
        day = F.pmod(F.datediff(F.lit("2026-01-12"), "delivered_on"), F.lit(2))
        for rows, path in zip(updates, watched):
            rows.where(day == part).coalesce(1).write.mode("append").parquet(path)

    land(0)
    stream_corrections(spark, ledgers, watched, f"{base}/out", 1, AS_OF)
    land(1)
    # Deliveries that come a second time change nothing.
    land(0)
    matches, exceptions = stream_corrections(spark, ledgers, watched, f"{base}/out", 1, AS_OF)
    restated = [restate(read_ledger(spark, path), rows).drop("delivered_on") for path, rows in zip(ledgers, updates)]
    want = reconcile(*restated, as_of=AS_OF).stage(f"{base}/want")
    assert bag(exceptions) == bag(want.exceptions)
    assert bag(matches) == bag(want.matches)
