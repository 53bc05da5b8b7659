"""The keyed comparison: both ledgers grouped by reference and joined once.

Every decision of the duplicate and exact passes depends only on how often a
reference occurs on each side:

* occurs twice or more on a side      -> set aside as DUPLICATE
* occurs exactly once on both sides   -> an exact pair
* occurs once on one side, not at all on the other -> residual for the fuzzy pass

So each side is aggregated by ``utr`` into a count plus the minimum of every
column. For a reference seen once the minima *are* that row; for a repeated
reference they are the duplicate representative (each minimum taken on its
own). The two aggregates are then full-outer-joined on plain equality, so a
NULL reference never finds a partner on the other side.

Why this shape scales: partial aggregation collapses hot references (or a
large NULL group) map-side before the shuffle, the aggregate output is
already hash-partitioned on ``utr`` so the join adds no exchange, and after
grouping every reference is unique per side, so the join is one-to-one and
cannot skew.

Several reconciliations can share one plan: columns named in ``by`` say which one
a row belongs to, and rows that differ in them never meet. They are never NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns whose group minimum represents a repeated reference.
REPRESENTATIVE_COLUMNS = ["record_id", "txn_id", "settlement_date"]

VALUE_COLUMNS = [
    "record_id",
    "txn_id",
    "amount_minor",
    "currency",
    "status",
    "counterparty",
    "txn_time",
    "settlement_date",
]


def key_groups(ledger: DataFrame, columns: list[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``utr`` of a ledger (NULL forms one group).

    Columns: ``utr``, ``n`` (rows with that reference), the group's minimum
    record id, transaction id and settlement date, each taken separately (the
    duplicate representative), and ``rest`` with the other ledger columns. Those
    are only read for references seen once, where any aggregate is the row
    itself; as one struct they cost one comparison per row. ``columns`` limits
    them to what a job needs, since fields inside the struct are not pruned.
    """
    rest = [c for c in VALUE_COLUMNS if c not in REPRESENTATIVE_COLUMNS and (columns is None or c in columns)]
    aggs = [F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in REPRESENTATIVE_COLUMNS]]
    if rest:
        aggs.append(F.min(F.struct(*rest)).alias("rest"))
    return ledger.groupBy(*by, "utr").agg(*aggs)


def _prefixed(groups: DataFrame, prefix: str, by: Sequence[str]) -> DataFrame:
    rest = groups.schema["rest"].dataType.names
    return groups.select(
        *[F.col(c).alias(prefix + c) for c in [*by, "utr", "n", *REPRESENTATIVE_COLUMNS]],
        *[F.col(f"rest.{c}").alias(prefix + c) for c in rest],
    )


# Values of the ``key_kind`` column of the keyed comparison.
DUPLICATE_KEY = "duplicate"  # repeated on either side
MATCH_KEY = "match"  # once on each side; amount, status and date agree
MISMATCH_KEY = "mismatch"  # once on each side; one of them definitely differs
UNRESOLVED_KEY = "unresolved"  # once on each side; differs only through NULLs
SWITCH_ONLY_KEY = "switch_only"  # once on the switch side, absent from the bank
BANK_ONLY_KEY = "bank_only"  # once on the bank side, absent from the switch
PAIR_KINDS = (MATCH_KEY, MISMATCH_KEY, UNRESOLVED_KEY)


# Columns a pair comparison needs: enough for exact pairs, matches and
# exceptions, without currency and time.
PAIR_COLUMNS = ["record_id", "txn_id", "amount_minor", "status", "counterparty", "settlement_date"]


def keyed_comparison(
    switch: DataFrame, bank: DataFrame, columns: list[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join of both sides' reference groups, with ``key_kind``.

    ``s_n``/``b_n`` is NULL when the reference does not occur on that side.
    ``key_kind`` (see the constants above) says what the passes do with the
    reference. A pair matches when amount, status and settlement date are all
    present and equal; it is a mismatch when at least one of them is present
    on both sides and different.

    Consumers select on ``key_kind`` rather than on counts or values: a
    condition on one side's columns lets the optimizer rewrite the outer join
    differently in each consumer (inner, left or right), whereas ``key_kind``
    always depends on both sides. So every consumer keeps the same full outer
    join, and the scans, map-side aggregation and shuffles below it are planned
    once and reused by every branch of a query.

    ``columns`` narrows the carried ledger columns (see :func:`key_groups`);
    amount, status and settlement date are always kept.
    """
    if columns is not None:
        columns = sorted(set(columns) | {"amount_minor", "status", "settlement_date"})
    return compare_groups(key_groups(switch, columns, by), key_groups(bank, columns, by), by)


def compare_groups(switch: DataFrame, bank: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The keyed comparison of two sides that are grouped already."""
    s, b = _prefixed(switch, "s_", by), _prefixed(bank, "b_", by)
    s_n = F.coalesce(F.col("s_n"), F.lit(0))
    b_n = F.coalesce(F.col("b_n"), F.lit(0))
    same = [F.col(f"s_{c}") == F.col(f"b_{c}") for c in ("amount_minor", "status", "settlement_date")]
    agree = same[0] & same[1] & same[2]
    differs = ~same[0] | ~same[1] | ~same[2]
    pair = (s_n == 1) & (b_n == 1)
    kind = (
        F.when((s_n > 1) | (b_n > 1), F.lit(DUPLICATE_KEY))
        .when(pair & F.coalesce(agree, F.lit(False)), F.lit(MATCH_KEY))
        .when(pair & F.coalesce(differs, F.lit(False)), F.lit(MISMATCH_KEY))
        .when(pair, F.lit(UNRESOLVED_KEY))
        .when(s_n == 1, F.lit(SWITCH_ONLY_KEY))
        .otherwise(F.lit(BANK_ONLY_KEY))
    )
    joined = s.join(b, [s[f"s_{c}"] == b[f"b_{c}"] for c in [*by, "utr"]], "full_outer").withColumn("key_kind", kind)
    return joined.withColumns({c: F.coalesce(f"s_{c}", f"b_{c}") for c in by}) if by else joined


def of_kind(keyed: DataFrame, *kinds: str) -> DataFrame:
    """Rows of the keyed comparison whose ``key_kind`` is one of ``kinds``."""
    return keyed.where(F.col("key_kind").isin(*kinds))


def side_rows(keyed: DataFrame, prefix: str, by: Sequence[str] = ()) -> DataFrame:
    """Turn ``{prefix}`` group columns back into the nine ledger columns."""
    return keyed.select(
        *by,
        F.col(f"{prefix}record_id").alias("record_id"),
        F.col(f"{prefix}txn_id").alias("txn_id"),
        F.col(f"{prefix}utr").alias("utr"),
        *[F.col(f"{prefix}{c}").alias(c) for c in VALUE_COLUMNS[2:]],
    )
