"""What became of open records while later deliveries landed, day after day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators.affected import RECORD, drawn_in, touched_rows
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.plans.reports import MATCHED, record_outcomes
from ledgermatch.sources.ledgers import LEDGER_NAMES

LANDING = ("landed_on",)


def standing_versions(ledgers: DataFrame, updates: DataFrame, first_day: str) -> DataFrame:
    """Every row of ``ledgers`` and ``updates`` with the days from which and before which it stands.

    ``ledgers`` lands on ``first_day``. A version lands on its ``delivered_on``, or
    on ``first_day`` if dated earlier, and stands until a later landing brings
    another. ``until`` is NULL for what still stands, and ``since`` is ``until``
    for ledger rows that never did.
    """
    first = F.lit(first_day).cast("date")
    landed = updates.withColumn("since", F.greatest("delivered_on", first))
    version = F.struct("delivered_on", "delivery_id", *(c for c in LEDGER_NAMES if c != "record_id"))
    last = landed.groupBy(*RECORD, "since").agg(F.max(version).alias("version"))
    following = F.lead("since").over(Window.partitionBy(*RECORD).orderBy("since"))
    versions = last.withColumn("until", following).select(*RECORD, "since", "until", "version.*")
    replaced = landed.groupBy(*RECORD).agg(F.min("since").alias("until"))
    delivered = ledgers.join(replaced, list(RECORD), "left").withColumn("since", first)
    columns = ["side", *LEDGER_NAMES, "since", "until"]
    return delivered.select(*columns).unionByName(versions.select(*columns))


def outcomes_by_landing(
    ledgers: DataFrame,
    updates: DataFrame,
    leftovers: DataFrame,
    first_day: str,
    stage_dir: str,
    rules: R.MatchRules = R.MatchRules(),
) -> DataFrame:
    """The outcome, after each landing day, of every record that some update may affect.

    All tables hold both ledgers, told apart by ``side``; ``leftovers`` are the rows
    that exact matching of ``ledgers`` left over. Each landing day is a
    reconciliation of its own, but all run in one plan, and only over rows that a
    change can reach. Columns: landed_on, side, record_id, outcome.
    """
    first = F.lit(first_day).cast("date")
    touched = touched_rows(standing_versions(ledgers, updates, first_day), updates)
    touched.write.parquet(f"{stage_dir}/touched")
    touched = touched.sparkSession.read.schema(touched.schema).parquet(f"{stage_dir}/touched")
    near = drawn_in(leftovers, touched, rules).withColumns({"since": first, "until": F.lit(None).cast("date")})
    # One row per day on which something landed, whatever the size of the ledgers.
    landings = updates.select(F.greatest("delivered_on", first).alias("day")).union(updates.sparkSession.range(1).select(first))
    days = F.array(*(F.lit(d) for (d,) in landings.distinct().orderBy("day").collect()))
    stands = lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until")))
    rows = touched.unionByName(near.select(*touched.columns)).withColumn(LANDING[0], F.explode(F.filter(days, stands)))
    switch, bank = (rows.where(F.col("side") == s).select(*LANDING, *LEDGER_NAMES) for s in (R.SWITCH, R.BANK))
    run = reconcile(switch, bank, first_day, rules, by=LANDING).stage(stage_dir)
    return record_outcomes(switch, bank, run.matches, run.exceptions, LANDING)


def late_match_lag(outcomes: DataFrame) -> DataFrame:
    """Records matched only at a later landing, by the days they stayed open until then.

    ``outcomes`` is :func:`outcomes_by_landing`. A record counts once, with the time
    from its first landing to the first one after which it was matched, and with its
    outcome just before; what happens to it later doesn't matter.
    """
    matched = F.min(F.when(F.col("outcome") == MATCHED, F.col("landed_on")))
    # One entry per landing day.
    history = F.array_sort(F.collect_list(F.struct("landed_on", "outcome")))
    records = outcomes.groupBy(*RECORD).agg(
        F.min("landed_on").alias("first"), matched.alias("matched"), history.alias("history")
    )
    before = F.filter("history", lambda x: x["landed_on"] < F.col("matched"))
    return (
        records.where(F.col("matched") > F.col("first"))
        .select(
            "side",
            F.element_at(before, -1)["outcome"].alias("open_class"),
            F.datediff("matched", "first").alias("days_open"),
        )
        .groupBy("side", "open_class", "days_open")
        .agg(F.count(F.lit(1)).alias("records"))
    )
