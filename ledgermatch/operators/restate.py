"""Restating a ledger from later deliveries of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sources.ledgers import LEDGER_NAMES


def latest_versions(updates: DataFrame) -> DataFrame:
    """The last version of each record: latest ``delivered_on``, then highest ``delivery_id``.

    A version counts as a whole, so its NULLs are kept.
    """
    others = [c for c in LEDGER_NAMES if c != "record_id"]
    version = F.struct("delivered_on", "delivery_id", *others)
    last = updates.groupBy("record_id").agg(F.max(version).alias("last"))
    return last.select("record_id", *(f"last.{c}" for c in others), "last.delivered_on")


def restate(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """``ledger`` with every record in ``updates`` replaced by its last version.

    One row takes the place of all ledger rows with its ``record_id``; a record
    that the ledger lacks is added. All other rows stay, repeated ones
    included. ``delivered_on`` tells which version a row comes from and is NULL
    for rows that stayed. Restating twice changes nothing.
    """
    latest = latest_versions(updates)
    stayed = ledger.select(*LEDGER_NAMES).join(updates.select("record_id"), "record_id", "left_anti")
    return stayed.withColumn("delivered_on", F.lit(None).cast("date")).unionByName(latest)
