"""Which rows a change of some records can affect.

A reconciliation decides a row by the rows that carry its reference. If that
leaves it over, leftover rows of the same amount and counterparty prefix decide.
So when records change, it is enough to reconcile again

* all rows that have a reference which a changed record has or had, and
* the other leftover rows that share amount and prefix with one of those.

No row outside this set shares a result with a row inside, so the results of the
set replace those that named its records before, and all others stand.

Tables here hold both ledgers: the nine ledger columns and ``side``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import counterparty_prefix

RECORD = ("side", "record_id")


def sharing(rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows that equal one of ``others`` in ``keys``, NULLs included; ``left_anti`` gives the rest."""
    others = others.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    return rows.join(others, [rows[k].eqNullSafe(others[f"_{k}"]) for k in keys], how)


def touched_rows(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows with a reference that any row of a ``changed`` record has.

    ``rows`` holds every version of every record, also those of the change.
    """
    return sharing(rows, sharing(rows, changed, RECORD), ["utr"])


def drawn_in(leftovers: DataFrame, touched: DataFrame, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """Leftover rows that ``touched`` rows may be candidates of, but whose reference is not touched.

    ``touched`` holds all versions, so a row is found by what a partner was before, too.
    """
    prefix = counterparty_prefix("counterparty", rules.prefix_length)
    apart = sharing(leftovers, touched, ["utr"], "left_anti").withColumn("_prefix", prefix)
    near = sharing(apart, touched.withColumn("_prefix", prefix), ["amount_minor", "_prefix"])
    return near.drop("_prefix")
