"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone. No ring table
is kept, and going from n to n + 1 shards moves about one row in n + 1, always
into the new shard (Lamping and Veach, "A fast, minimal memory, consistent hash
algorithm", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.staging import TaskCounter, number_within
from ledgermatch.sources.staging import stage


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, all keys at once."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    reach = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = reach[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        # A jump past the last shard ends the walk; capping it keeps it an integer.
        reach[active] = np.minimum((shard[active] + 1) * (2.0**31 / draw), shards).astype(np.int64)
        active = active[reach[active] < shards]
    return shard


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in key order.
    Rows with a null key share one shard; repeated keys stay together. An empty
    table gives an empty result. ``df`` should hold only the columns to keep:
    they are shuffled once into key order. Own columns named like the added
    ones are replaced.
    """
    df = df.drop("shard", "grown_shard", "slot", "key_hash", "task", "seen", "base")
    hashed = (
        df.withColumn("key_hash", F.xxhash64(key))
        .repartitionByRange(F.col(key))
        .sortWithinPartitions(key)
    )
    kept = df.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TaskCounter("shard")
        for rows in batches:
            keys = rows["key_hash"].to_numpy().view(np.uint64)
            rows = rows[kept].assign(shard=jump_hash(keys, shards), grown_shard=jump_hash(keys, shards + 1))
            yield counter.add(rows)

    schema = df.schema
    for name, kind in (("shard", "integer"), ("grown_shard", "integer"), ("task", "integer"), ("seen", "long")):
        schema = schema.add(name, kind)
    return number_within(stage(hashed.mapInPandas(place, schema), "shards"), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one Parquet folder per shard."""
    df.write.partitionBy("shard").parquet(path)
