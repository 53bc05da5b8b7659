"""Turning what is left into exceptions, and assembling the two outputs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import age_days, aging_bucket, severity_of
from ledgermatch.operators.exact import MATCH_COLUMNS, RAW_EXCEPTION_COLUMNS

EXCEPTION_COLUMNS = [
    "txn_id",
    "switch_record_id",
    "bank_record_id",
    "switch_utr",
    "bank_utr",
    "exception_class",
    "detected_class",
    "side",
    "severity",
    "aging_bucket",
    "settlement_date",
    "detail",
]



def _null_str() -> F.Column:
    return F.lit(None).cast("string")


def missing_exceptions(switch_left: DataFrame, bank_left: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Leftover switch rows are MISSING_IN_BANK, leftover bank rows MISSING_IN_SWITCH.

    ``side`` names where the record is absent; the absent side's id and
    reference are NULL.
    """
    s = switch_left.select(
        *by,
        "txn_id",
        F.col("record_id").alias("switch_record_id"),
        _null_str().alias("bank_record_id"),
        F.col("utr").alias("switch_utr"),
        _null_str().alias("bank_utr"),
        F.lit(R.MISSING_IN_BANK).alias("exception_class"),
        F.lit(R.BANK).alias("side"),
        "settlement_date",
        F.lit(R.MISSING_IN_BANK_DETAIL).alias("detail"),
    )
    b = bank_left.select(
        *by,
        "txn_id",
        _null_str().alias("switch_record_id"),
        F.col("record_id").alias("bank_record_id"),
        _null_str().alias("switch_utr"),
        F.col("utr").alias("bank_utr"),
        F.lit(R.MISSING_IN_SWITCH).alias("exception_class"),
        F.lit(R.SWITCH).alias("side"),
        "settlement_date",
        F.lit(R.MISSING_IN_SWITCH_DETAIL).alias("detail"),
    )
    return s.unionByName(b)


def exceptions_union(*parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bag union of raw exception tables, no de-duplication."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(*by, *RAW_EXCEPTION_COLUMNS) for p in parts])


def exceptions_final(
    raw: DataFrame,
    as_of: str | _dt.date | None = None,
    rules: R.MatchRules = R.MatchRules(),
    by: Sequence[str] = (),
) -> DataFrame:
    """The exception queue: raw exceptions with detected class, severity and age bucket.

    ``as_of`` pins the aging date (default: today); the age itself is not output.
    """
    return raw.select(
        *by,
        "txn_id",
        "switch_record_id",
        "bank_record_id",
        "switch_utr",
        "bank_utr",
        "exception_class",
        F.col("exception_class").alias("detected_class"),
        "side",
        severity_of("exception_class").alias("severity"),
        aging_bucket("settlement_date", as_of, rules).alias("aging_bucket"),
        "settlement_date",
        "detail",
    )


def exception_severity(raw: DataFrame) -> DataFrame:
    """Severity of every exception class present."""
    return raw.select("exception_class").distinct().select(
        "exception_class", severity_of("exception_class").alias("severity")
    )


def exception_aging(
    raw: DataFrame, as_of: str | _dt.date | None = None, rules: R.MatchRules = R.MatchRules()
) -> DataFrame:
    """Age in days and bucket of every distinct settlement date in the queue."""
    return raw.select("settlement_date").distinct().select(
        "settlement_date",
        age_days("settlement_date", as_of).alias("age_days"),
        aging_bucket("settlement_date", as_of, rules).alias("aging_bucket"),
    )


def matches_final(*parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bag union of exact and fuzzy matches in the fourteen match columns."""
    return reduce(lambda a, b: a.unionByName(b), [p.select(*by, *MATCH_COLUMNS) for p in parts])
