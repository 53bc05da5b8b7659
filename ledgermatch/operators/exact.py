"""Exact-key matching over references that occur once on each side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import differs
from ledgermatch.operators.keyed import (
    BANK_ONLY_KEY,
    MATCH_KEY,
    MISMATCH_KEY,
    PAIR_KINDS,
    SWITCH_ONLY_KEY,
    of_kind,
    side_rows,
)

PAIR_FIELDS = ["record_id", "txn_id", "utr", "amount_minor", "status", "counterparty", "settlement_date"]

EXACT_PAIR_COLUMNS = [
    "switch_record_id",
    "bank_record_id",
    "switch_txn_id",
    "bank_txn_id",
    "switch_utr",
    "bank_utr",
    "switch_amount_minor",
    "bank_amount_minor",
    "switch_status",
    "bank_status",
    "switch_counterparty",
    "bank_counterparty",
    "switch_settlement_date",
    "bank_settlement_date",
]

MATCH_COLUMNS = [
    "switch_txn_id",
    "bank_txn_id",
    "txn_id",
    "switch_record_id",
    "bank_record_id",
    "switch_utr",
    "bank_utr",
    "amount_minor",
    "status",
    "counterparty",
    "switch_settlement_date",
    "bank_settlement_date",
    "match_reason",
    "detected_class",
]

RAW_EXCEPTION_COLUMNS = [
    "txn_id",
    "switch_record_id",
    "bank_record_id",
    "switch_utr",
    "bank_utr",
    "exception_class",
    "side",
    "settlement_date",
    "detail",
]


def exact_pairs(keyed: DataFrame) -> DataFrame:
    """One row per reference seen exactly once on each side, with both rows' fields."""
    src = {"switch": "s_", "bank": "b_"}
    cols = []
    for name in EXACT_PAIR_COLUMNS:
        side, field = name.split("_", 1)
        cols.append(F.col(src[side] + field).alias(name))
    return of_kind(keyed, *PAIR_KINDS).select(*cols)


def _pair_view(keyed: DataFrame, kind: str, by: Sequence[str]) -> DataFrame:
    src = {"switch": "s_", "bank": "b_"}
    cols = []
    for name in EXACT_PAIR_COLUMNS:
        side, field = name.split("_", 1)
        cols.append(F.col(src[side] + field).alias(name))
    return of_kind(keyed, kind).select(*by, *cols)


def exact_matches(keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pairs whose amount, status and settlement date are all present and equal.

    Currency, counterparty, time and transaction id are not compared. Values
    in the output come from the switch row.
    """
    return _pair_view(keyed, MATCH_KEY, by).select(
        *by,
        "switch_txn_id",
        "bank_txn_id",
        F.col("switch_txn_id").alias("txn_id"),
        "switch_record_id",
        "bank_record_id",
        "switch_utr",
        "bank_utr",
        F.col("switch_amount_minor").alias("amount_minor"),
        F.col("switch_status").alias("status"),
        F.col("switch_counterparty").alias("counterparty"),
        "switch_settlement_date",
        "bank_settlement_date",
        F.lit(R.EXACT_REASON).alias("match_reason"),
        F.lit(None).cast("string").alias("detected_class"),
    )


def exact_exceptions(keyed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pairs that definitely disagree, one class each: amount, then status, then date.

    A field only proves a disagreement when both sides carry it, so a pair
    whose sole differences involve NULLs lands in neither the matches nor here.
    """
    amount = differs("switch_amount_minor", "bank_amount_minor")
    status = differs("switch_status", "bank_status")
    cls = (
        F.when(amount, F.lit(R.AMOUNT_MISMATCH))
        .when(status, F.lit(R.STATUS_MISMATCH))
        .otherwise(F.lit(R.LATE_SETTLEMENT))
    )
    detail = (
        F.when(amount, F.lit(R.AMOUNT_DETAIL))
        .when(status, F.lit(R.STATUS_DETAIL))
        .otherwise(F.lit(R.LATE_DETAIL))
    )
    return _pair_view(keyed, MISMATCH_KEY, by).select(
        *by,
        F.col("switch_txn_id").alias("txn_id"),
        "switch_record_id",
        "bank_record_id",
        "switch_utr",
        "bank_utr",
        cls.alias("exception_class"),
        F.lit(R.BOTH).alias("side"),
        F.col("switch_settlement_date").alias("settlement_date"),
        detail.alias("detail"),
    )


def exact_residuals(keyed: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows left for the fuzzy pass, per side, as nine ledger columns.

    A row is left when its reference occurs once on its own side and not at
    all on the other; a lone NULL reference therefore stays.
    """
    switch = side_rows(of_kind(keyed, SWITCH_ONLY_KEY), "s_", by)
    bank = side_rows(of_kind(keyed, BANK_ONLY_KEY), "b_", by)
    return switch, bank
