"""Shared fixtures: one local Spark session and small ledger builders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgermatch.session import LOCAL_WORK_KEY, build_session
from ledgermatch.sources.ledgers import LEDGER_SCHEMA


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]", app_name="ledgermatch-tests", shuffle_partitions=8, conf={"spark.driver.memory": "6g"}
    )
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.conf.set(LOCAL_WORK_KEY, str(tmp_path_factory.mktemp("work")))
    yield session


D1 = dt.date(2024, 1, 1)
T1 = dt.datetime(2024, 1, 1, 14, 20)


def row(
    record_id: str,
    txn_id: int | None,
    utr: str | None,
    amount: int | None = 100,
    status: str | None = "SETTLED",
    counterparty: str | None = "Blue Heron Books",
    date: dt.date | None = D1,
    currency: str | None = "INR",
) -> tuple:
    """One ledger row in column order; defaults follow a plain settled payment."""
    return (record_id, txn_id, utr, amount, currency, status, counterparty, T1, date)


def ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def day(n: int) -> dt.date:
    """Day ``n`` of January 2024."""
    return dt.date(2024, 1, n)
