"""Scalar expressions used across the reconciliation stages.

Everything here returns a ``Column`` made of JVM-side built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch import rules as R


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counterparty_prefix(counterparty: str | Column, length: int = 16) -> Column:
    """First ``length`` characters of a counterparty name, case- and blank-sensitive.

    ``substring`` counts Unicode code points, so names in Devanagari or Chinese
    are cut by characters, not bytes. NULL stays NULL.
    """
    return F.substring(_col(counterparty), 1, length)


def differs(left: str | Column, right: str | Column) -> Column:
    """True only when both values are present and different.

    NULL on either side gives NULL, which a filter treats as false: a missing
    value never proves a disagreement.
    """
    return _col(left) != _col(right)


def day_distance(later: str | Column, earlier: str | Column) -> Column:
    """Signed day difference ``later - earlier`` as a 64-bit integer."""
    return F.datediff(_col(later), _col(earlier)).cast("bigint")


def severity_of(exception_class: str | Column) -> Column:
    """Severity of an exception class: CRITICAL, HIGH or MEDIUM."""
    c = _col(exception_class)
    return (
        F.when(c.isin(*R.CRITICAL_CLASSES), F.lit(R.CRITICAL))
        .when(c.isin(*R.HIGH_CLASSES), F.lit(R.HIGH))
        .otherwise(F.lit(R.MEDIUM))
    )


def as_of_column(as_of: str | _dt.date | None) -> Column:
    """The aging reference date; ``None`` means today on the session clock."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def age_days(settlement_date: str | Column, as_of: str | _dt.date | None) -> Column:
    """Days from the settlement date to the as-of date; negative for future dates."""
    return day_distance(as_of_column(as_of), settlement_date)


def aging_bucket(
    settlement_date: str | Column,
    as_of: str | _dt.date | None,
    rules: R.MatchRules = R.MatchRules(),
) -> Column:
    """Age bucket: up to ``fresh_days`` (future dates included), up to
    ``week_days``, otherwise (a NULL date included) the oldest bucket."""
    age = age_days(settlement_date, as_of)
    return (
        F.when(age <= rules.fresh_days, F.lit(R.AGE_0_1))
        .when(age <= rules.week_days, F.lit(R.AGE_2_7))
        .otherwise(F.lit(R.AGE_8_PLUS))
    )


def seeded_hash(seed: int, field: str, key: str | Column) -> Column:
    """A repeatable 60-bit pseudo-random integer for ``(seed, field, key)``.

    The first 15 hex digits of ``md5('seed:field:key')`` as a non-negative
    long. It depends only on the row's own values, never on partitioning or
    row order, so the same seed gives the same rows on any cluster layout.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
