"""Duplicate detection: references that occur more than once on a side.

Repeated references are set aside before any matching. The exception names
one representative per side, built from the smallest transaction id, record
id and settlement date of the group, each taken separately (so the
representative need not be a real row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators.keyed import DUPLICATE_KEY, key_groups, of_kind


def key_multiplicity(ledger: DataFrame) -> DataFrame:
    """Every ledger row with ``utr_count``, the rows on its side sharing its ``utr``.

    Counts are computed by a grouped aggregate (combined map-side) and joined
    back null-safely, rather than by a window over ``utr``: a window would send
    a hot reference, or a large NULL group, to a single task, whereas the join
    side with the big group is split by adaptive skew handling.
    """
    counts = ledger.groupBy("utr").agg(F.count(F.lit(1)).alias("utr_count"))
    counts = counts.withColumnRenamed("utr", "_count_utr")
    joined = ledger.join(counts, ledger["utr"].eqNullSafe(counts["_count_utr"]), "inner")
    return joined.drop("_count_utr")


def duplicate_keys(keyed: DataFrame) -> DataFrame:
    """Distinct references repeated on either side (NULL once if any side repeats it)."""
    return (
        of_kind(keyed, DUPLICATE_KEY)
        .select(F.when(F.col("s_n") > 1, F.col("s_utr")).otherwise(F.col("b_utr")).alias("utr"))
        .distinct()
    )


def duplicate_representatives(ledger: DataFrame, side: str) -> DataFrame:
    """Per repeated reference of one side: its minimum txn id, record id and date."""
    g = key_groups(ledger, columns=[])
    return g.where(F.col("n") > 1).select(
        F.lit(side).alias("side"),
        F.col("utr"),
        F.col("txn_id"),
        F.col("record_id"),
        F.col("settlement_date"),
    )


def duplicate_exceptions(keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One DUPLICATE exception per repeated reference group.

    A side's columns are filled only where that side repeats the reference; a
    single row on the other side is named nowhere. The transaction id and date
    are the switch group's, falling back to the bank group's where the switch
    side has none. ``side`` is BOTH when both
    named references are non-NULL, SWITCH when only the switch's is, otherwise
    BANK (which also labels a repeated NULL reference on the switch side).
    """
    s_dup = F.col("s_n") > 1
    b_dup = F.col("b_n") > 1
    switch_utr = F.when(s_dup, F.col("s_utr"))
    bank_utr = F.when(b_dup, F.col("b_utr"))
    return of_kind(keyed, DUPLICATE_KEY).select(
        *by,
        F.coalesce(F.when(s_dup, F.col("s_txn_id")), F.when(b_dup, F.col("b_txn_id"))).alias("txn_id"),
        F.when(s_dup, F.col("s_record_id")).alias("switch_record_id"),
        F.when(b_dup, F.col("b_record_id")).alias("bank_record_id"),
        switch_utr.alias("switch_utr"),
        bank_utr.alias("bank_utr"),
        F.lit(R.DUPLICATE).alias("exception_class"),
        F.when(switch_utr.isNotNull() & bank_utr.isNotNull(), F.lit(R.BOTH))
        .when(switch_utr.isNotNull(), F.lit(R.SWITCH))
        .otherwise(F.lit(R.BANK))
        .alias("side"),
        F.coalesce(F.when(s_dup, F.col("s_settlement_date")), F.when(b_dup, F.col("b_settlement_date"))).alias(
            "settlement_date"
        ),
        F.lit(R.DUPLICATE_DETAIL).alias("detail"),
    )


def duplicate_copy_records(switch: DataFrame, bank: DataFrame) -> DataFrame:
    """A row for each record behind a repeated reference.

    Columns: side, utr, record_id, copies (rows of that record, re-deliveries
    included) and reference_rows (rows of that side with the reference). A
    reference may hold any share of a ledger: only counts are combined for it.
    """

    def one_side(ledger: DataFrame, side: str) -> DataFrame:
        records = ledger.groupBy("utr", "record_id").agg(F.count(F.lit(1)).alias("copies"))
        repeated = records.groupBy(F.col("utr").alias("reference")).agg(F.sum("copies").alias("reference_rows"))
        repeated = repeated.where(F.col("reference_rows") > 1)
        return records.join(repeated, F.col("utr").eqNullSafe(F.col("reference"))).select(
            F.lit(side).alias("side"), "utr", "record_id", "copies", "reference_rows"
        )

    return one_side(switch, R.SWITCH).unionByName(one_side(bank, R.BANK))
