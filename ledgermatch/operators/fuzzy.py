"""Constrained fuzzy matching of the rows the exact pass left over.

A switch row and a bank row are *candidates* when they carry the same
non-NULL amount, the same non-NULL counterparty prefix and settlement dates
at most ``date_band_days`` apart. References, status and currency are not
looked at. A candidate is accepted only when it is the sole candidate of both
records; every switch record with any other candidate configuration is
reported AMBIGUOUS with its best-ranked candidate (closest date, then lowest
bank record id as a string).

``resolve`` decides every record without forming a single pair. Each side is
aggregated into blocks ``(amount, prefix, day)``; a record's candidate count is
the sum of the other side's block sizes over the days in its band, and its
rank-1 candidate is the minimum of ``(distance, record id)`` over those blocks.
A bank block's own candidate count is the same for every row in it, so the
rank-1 candidate carries it along. Work and output are linear in the residual
rows however hot a block is; rows are joined to their block summaries on the
block key, where the summary side is unique per key and adaptive skew handling
splits a hot block's rows across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import counterparty_prefix

BLOCK = ["amount_minor", "cp_prefix", "settlement_date"]


def _with_prefix(df: DataFrame, rules: R.MatchRules) -> DataFrame:
    return df.withColumn("cp_prefix", counterparty_prefix("counterparty", rules.prefix_length))


def _valid(df: DataFrame) -> F.Column:
    """Rows that can have candidates: amount, prefix and date all present."""
    return F.col("amount_minor").isNotNull() & F.col("cp_prefix").isNotNull() & F.col("settlement_date").isNotNull()


def _offsets(rules: R.MatchRules) -> F.Column:
    band = F.lit(rules.date_band_days)
    return F.sequence(-band, band)


def block_links(switch_res: DataFrame, bank_res: DataFrame, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """Which blocks of leftover rows can match each other, and how many rows each holds.

    A block shares amount, counterparty prefix and settlement day. Every row of
    the switch block is a candidate of every row of the bank block, so this says
    what a list of pairs would, in rows that grow with the blocks. Columns:
    amount_minor, cp_prefix, switch_settlement_date, bank_settlement_date,
    date_distance, switch_rows, bank_rows.
    """

    def blocks(df: DataFrame, side: str) -> DataFrame:
        rows = _with_prefix(df, rules)
        return rows.where(_valid(rows)).groupBy(*BLOCK).agg(F.count(F.lit(1)).alias(f"{side}_rows"))

    probes = blocks(switch_res, "switch").withColumn("offset", F.explode(_offsets(rules)))
    probes = probes.withColumnRenamed("settlement_date", "switch_settlement_date").withColumn(
        "settlement_date", F.date_add("switch_settlement_date", F.col("offset"))
    )
    return probes.join(blocks(bank_res, "bank"), BLOCK).select(
        "amount_minor", "cp_prefix", "switch_settlement_date", F.col("settlement_date").alias("bank_settlement_date"),
        F.abs("offset").cast("bigint").alias("date_distance"), "switch_rows", "bank_rows",
    )


@dataclass
class FuzzyResolution:
    """Per-record outcome of the fuzzy pass.

    records: every residual row of both sides with ``side``,
        ``candidate_count`` and, for switch rows, ``top``: the rank-1 candidate
        (distance, bank record id, reference, txn id, date, currency and that
        bank record's own candidate count), NULL when there is none.
    """

    records: DataFrame
    by: Sequence[str] = ()

    @property
    def switch(self) -> DataFrame:
        """Switch residual rows with ``candidate_count`` and ``top``."""
        return self.records.where(F.col("side") == R.SWITCH).drop("side")

    @property
    def bank(self) -> DataFrame:
        """Bank residual rows with ``candidate_count``."""
        return self.records.where(F.col("side") == R.BANK).drop("side", "top")


def resolve(
    switch_res: DataFrame, bank_res: DataFrame, rules: R.MatchRules = R.MatchRules(), by: Sequence[str] = ()
) -> FuzzyResolution:
    """Decide every residual record of both sides without forming pairs.

    Four shuffles, all of block summaries except the last: (1) both sides'
    rows are counted per block in one aggregate, which also keeps each block's
    lowest bank record; (2) switch block sizes are spread over the band and
    summed into each bank block's candidate count; (3) bank block sizes and
    lowest records (with that candidate count) are spread over the band and
    reduced into each switch block's candidate count and rank-1 candidate;
    (4) the rows are joined to the summary of their own block. Rows with a
    NULL amount, prefix or date form blocks with a NULL key, which never join
    (and are not filtered out, so the optimizer has no one-sided filter to
    push into the keyed join below). Rows that differ in a column of ``by`` are
    never candidates of each other; such columns may also hold the rules.
    """
    cols = list(switch_res.columns)
    rows = (
        _with_prefix(switch_res, rules).withColumn("side", F.lit(R.SWITCH))
        .unionByName(_with_prefix(bank_res, rules).withColumn("side", F.lit(R.BANK)))
    )
    is_switch = F.col("side") == R.SWITCH
    block = [*by, *BLOCK]
    blocks = rows.groupBy(*block).agg(
        F.count(F.when(is_switch, F.lit(1))).alias("switch_rows"),
        F.count(F.when(~is_switch, F.lit(1))).alias("bank_rows"),
        F.min(F.when(~is_switch, F.struct("record_id", "utr", "txn_id", "settlement_date", "currency"))).alias("first"),
    )

    def reach(df: DataFrame, carry: list[str]) -> DataFrame:
        # Copy each block summary to every day within its band: keyed by
        # (amount, prefix, day), it describes what a record on that day sees.
        return df.select(
            *by,
            "amount_minor",
            "cp_prefix",
            F.explode(_offsets(rules)).alias("offset"),
            "settlement_date",
            *carry,
        ).withColumn("settlement_date", F.date_add("settlement_date", F.col("offset")))

    bank_view = (
        reach(blocks.where(F.col("switch_rows") > 0), ["switch_rows"])
        .groupBy(*block)
        .agg(F.sum("switch_rows").alias("bank_candidates"))
    )
    top = F.struct(
        F.abs(F.col("offset")).cast("bigint").alias("date_distance"),
        F.col("first.record_id").alias("record_id"),
        F.col("first.utr").alias("utr"),
        F.col("first.txn_id").alias("txn_id"),
        F.col("first.settlement_date").alias("settlement_date"),
        F.col("first.currency").alias("currency"),
        F.coalesce(F.col("bank_candidates"), F.lit(0)).cast("bigint").alias("candidate_count"),
    )
    switch_view = (
        reach(blocks.where(F.col("bank_rows") > 0).join(bank_view, block, "left"), ["bank_rows", "first", "bank_candidates"])
        .select(*block, "bank_rows", top.alias("top"))
        .groupBy(*block)
        .agg(F.sum("bank_rows").alias("switch_candidates"), F.min("top").alias("top"))
    )
    view = bank_view.join(switch_view, block, "full_outer")
    joined = rows.join(view, block, "left")
    count = F.when(is_switch, F.col("switch_candidates")).otherwise(F.col("bank_candidates"))
    return FuzzyResolution(
        joined.select(
            *cols,
            "side",
            F.coalesce(count, F.lit(0)).cast("bigint").alias("candidate_count"),
            F.when(is_switch, F.col("top")).alias("top"),
        ),
        by,
    )


def _is_match() -> F.Column:
    return (F.col("candidate_count") == 1) & (F.col("top.candidate_count") == 1)


def sole_pairs(res: FuzzyResolution) -> DataFrame:
    """Switch rows whose ``top`` candidate is their only one, and they its only one."""
    return res.switch.where(_is_match())


def fuzzy_matches(res: FuzzyResolution) -> DataFrame:
    """Pairs that are each other's only candidate, labelled REFERENCE_MANGLED."""
    return sole_pairs(res).select(
        *res.by,
        F.col("txn_id").alias("switch_txn_id"),
        F.col("top.txn_id").alias("bank_txn_id"),
        F.col("txn_id"),
        F.col("record_id").alias("switch_record_id"),
        F.col("top.record_id").alias("bank_record_id"),
        F.col("utr").alias("switch_utr"),
        F.col("top.utr").alias("bank_utr"),
        "amount_minor",
        "status",
        "counterparty",
        F.col("settlement_date").alias("switch_settlement_date"),
        F.col("top.settlement_date").alias("bank_settlement_date"),
        F.lit(R.FUZZY_REASON).alias("match_reason"),
        F.lit(R.REFERENCE_MANGLED).alias("detected_class"),
    )


def contested(res: FuzzyResolution) -> DataFrame:
    """Switch rows that have candidates but no match."""
    return res.switch.where((F.col("candidate_count") >= 1) & ~_is_match())


def fuzzy_ambiguous(res: FuzzyResolution) -> DataFrame:
    """One AMBIGUOUS exception per switch record whose rank-1 pair is contested."""
    return contested(res).select(
        *res.by,
        "txn_id",
        F.col("record_id").alias("switch_record_id"),
        F.col("top.record_id").alias("bank_record_id"),
        F.col("utr").alias("switch_utr"),
        F.col("top.utr").alias("bank_utr"),
        F.lit(R.AMBIGUOUS).alias("exception_class"),
        F.lit(R.BOTH).alias("side"),
        "settlement_date",
        F.lit(R.AMBIGUOUS_DETAIL).alias("detail"),
    )


def top_candidates(res: FuzzyResolution, most: int, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """The ``most`` best candidates of each AMBIGUOUS switch record, for its reviewers.

    Ranked by date distance, then by bank record id. ``candidate_count`` tells how many
    candidates there are in all, and ``bank_candidate_count`` how many switch records
    want this one. No pairs are formed: each bank block keeps its ``most`` first
    records, which tasks pick before the shuffle, a switch block merges those of the
    blocks within its band, and rows take over what their block has.
    """
    first = Window.partitionBy(*BLOCK).orderBy("record_id")
    bank = _with_prefix(res.bank, rules)
    bank = bank.where(_valid(bank)).withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= most)
    listed = bank.groupBy(*BLOCK).agg(F.collect_list(F.struct("record_id", "candidate_count", "utr")).alias("listed"))
    offset = F.explode(_offsets(rules)).alias("offset")
    spread = listed.select("amount_minor", "cp_prefix", "settlement_date", "listed", offset).select(
        "amount_minor",
        "cp_prefix",
        F.date_add("settlement_date", F.col("offset")).alias("settlement_date"),
        F.transform("listed", lambda x: F.struct(F.abs("offset").cast("bigint").alias("distance"), x.alias("bank"))).alias("listed"),
    )
    best = F.slice(F.array_sort(F.flatten(F.collect_list("listed"))), 1, most)
    ranked = spread.groupBy(*BLOCK).agg(best.alias("best"))
    return (
        _with_prefix(contested(res), rules).join(ranked, BLOCK)
        .select(F.col("record_id").alias("switch_record_id"), "candidate_count", F.posexplode("best").alias("at", "x"))
        .select(
            "switch_record_id",
            F.col("x.bank.record_id").alias("bank_record_id"),
            (F.col("at") + 1).cast("bigint").alias("candidate_rank"),
            F.col("x.distance").alias("date_distance"),
            F.col("x.bank.candidate_count").alias("bank_candidate_count"),
            F.col("x.bank.utr").alias("bank_utr"),
            "candidate_count",
        )
    )


def candidate_counts(res: FuzzyResolution) -> DataFrame:
    """Records with at least one candidate and their candidate count, per side."""
    s = res.switch.where(F.col("candidate_count") >= 1).select(
        F.lit(R.SWITCH).alias("side"), "record_id", "candidate_count"
    )
    b = res.bank.where(F.col("candidate_count") >= 1).select(
        F.lit(R.BANK).alias("side"), "record_id", "candidate_count"
    )
    return s.unionByName(b)


def fuzzy_consumed(res: FuzzyResolution) -> DataFrame:
    """Record ids the fuzzy pass uses up: every record with a candidate."""
    return candidate_counts(res).select("side", "record_id")


def fuzzy_residuals(res: FuzzyResolution) -> tuple[DataFrame, DataFrame]:
    """Residual rows with no candidate at all, per side, as ledger columns."""
    s = res.switch.where(F.col("candidate_count") == 0).drop("candidate_count", "top")
    b = res.bank.where(F.col("candidate_count") == 0).drop("candidate_count")
    return s, b


def block_sizes(switch_res: DataFrame, bank_res: DataFrame, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """Residual rows per side in every non-empty fuzzy block."""
    s = _with_prefix(switch_res, rules)
    b = _with_prefix(bank_res, rules)
    tagged = s.select(*BLOCK, F.lit(1).alias("s"), F.lit(0).alias("b")).unionByName(
        b.select(*BLOCK, F.lit(0).alias("s"), F.lit(1).alias("b"))
    )
    # Blocks with a NULL part are dropped after grouping, by a flag computed in
    # the aggregate, so the filter is not pushed into the keyed join.
    return (
        tagged.groupBy(*BLOCK)
        .agg(
            F.sum("s").cast("bigint").alias("switch_rows"),
            F.sum("b").cast("bigint").alias("bank_rows"),
            F.max(_valid(tagged)).alias("_valid"),
        )
        .where("_valid")
        .select(F.col("amount_minor"), F.col("cp_prefix").alias("counterparty_prefix"), "settlement_date", "switch_rows", "bank_rows")
    )
