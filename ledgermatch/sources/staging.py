"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermatch.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    Later jobs then neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
