"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import seeded_hash

# A group's rows are summed up in this many slices.
SLICES = 4096


def running_total(rows: DataFrame, value: str, by: Sequence[str], key: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``_before``, the sum of ``value`` over the rows before each of its group, and ``_total``.

    A group's rows stand in a random order that depends on ``seed`` and ``key``
    alone, where ``key`` is unique. So one group may hold most rows: they fall
    into slices by their hash, the sums of the slices say where each one starts,
    and only a slice is sorted by one task. NULLs in ``by`` form one group.
    """
    sliced = rows.withColumn("_hash", seeded_hash(seed, "order", key)).withColumn("_slice", F.pmod("_hash", F.lit(SLICES)))
    sums = sliced.groupBy(*by, "_slice").agg(F.sum(value).alias("_sum"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "_slice", F.sum("_sum").over(earlier).alias("_start"), F.sum("_sum").over(group).alias("_total"))
    own = Window.partitionBy(*by, "_slice").orderBy("_hash", key).rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_own", F.sum(value).over(own)).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*by, "_slice"]]
    before = F.coalesce("r._own", F.lit(0)) + F.coalesce("s._start", F.lit(0))
    return placed.join(starts.alias("s"), same).select(*[f"r.{c}" for c in rows.columns], before.alias("_before"), "s._total")
