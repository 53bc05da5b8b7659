"""Numbering without a global sort."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class TaskCounter:
    """Numbers the rows of each group in the order one task sees them.

    ``add`` gives a batch the columns ``task`` (the partition) and ``seen``
    (how many rows of the same group came before in this task). The counts
    held are one per group, so groups must be few: shards, lengths.
    """

    def __init__(self, group: str):
        self.group = group
        self.counts: dict = {}
        self.task = TaskContext.get().partitionId()

    def add(self, rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(self.group, sort=False)
        before = rows[self.group].map(lambda g: self.counts.get(g, 0)).astype("int64")
        rows = rows.assign(task=self.task, seen=before + groups.cumcount())
        for g, n in groups.size().items():
            self.counts[g] = self.counts.get(g, 0) + int(n)
        return rows


def number_within(counted: DataFrame, group: str, name: str) -> DataFrame:
    """Turn the staged ``task`` and ``seen`` columns of :class:`TaskCounter` into
    one gapless number per row of a group, starting at 0.

    Only one row per task and group is summed up, so a group that holds most
    rows is still numbered by all tasks.
    """
    per_task = counted.groupBy("task", group).agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("task", group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (
        counted.join(base, ["task", group])
        .withColumn(name, F.col("base") + F.col("seen"))
        .drop("task", "seen", "base")
    )
