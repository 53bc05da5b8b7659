"""Ledgers that outsiders can reconcile without learning ids, references or names.

Pseudonyms come from a keyed hash, so nobody without the key can compute or
reverse them. They are made in Python workers: as a literal of a Spark
expression the key would show in plans and event logs.
"""

from __future__ import annotations

from base64 import urlsafe_b64encode
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R

# One keyed hash for each purpose, so equal values of two columns have nothing in common.
RECORD, REFERENCE, PREFIX, NAME, TRANSACTION = (p.encode() for p in ("record", "utr", "prefix", "name", "txn"))
HALF = (1 << 32) - 1


def _digest(key: bytes, purpose: bytes, value: str, size: int) -> bytes:
    return blake2b(value.encode(), key=key, person=purpose, digest_size=size).digest()


def hidden_number(key: bytes, value: int) -> int:
    """Another 64-bit integer for each 64-bit integer, never the same one for two.

    A hash could give two ids one pseudonym in a large ledger. So each half of the
    number is masked by a keyed hash of the other half, in four turns, which can be
    undone with the key.
    """
    left, right = (value >> 32) & HALF, value & HALF
    for turn in range(4):
        left, right = right, left ^ int.from_bytes(_digest(key, TRANSACTION, f"{turn}:{right}", 4), "big")
    joined = left << 32 | right
    return joined - (1 << 64) if joined >> 63 else joined


def hidden_name(key: bytes, value: str, prefix_length: int) -> str:
    """A pseudonym that shares its first characters with another exactly if the names do."""
    # Letters of six bits each: 96 bits for the usual 16.
    letters = urlsafe_b64encode(_digest(key, PREFIX, value[:prefix_length], min(64, prefix_length))).decode()
    return letters[:prefix_length].ljust(prefix_length, "-") + _digest(key, NAME, value, 16).hex()


def _mapped(column: str, change: Callable[[str], str]) -> Column:
    def run(values: pd.Series) -> pd.Series:
        return values.map(change, na_action="ignore")

    return F.pandas_udf(run, "string")(F.col(column).cast("string"))


def _transaction(key: bytes) -> Column:
    return _mapped("txn_id", lambda v: str(hidden_number(key, int(v)))).cast("bigint")


def check_key(key: bytes) -> None:
    """Keys have 16 to 64 bytes; a shorter one could be guessed."""
    if not 16 <= len(key) <= 64:
        raise ValueError("the secret key must have 16 to 64 bytes")


def hide_ledger(ledger: DataFrame, key: bytes, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """``ledger`` with pseudonyms for record_id, txn_id, utr and counterparty.

    NULLs and all other columns stay. Equal values have equal pseudonyms on both
    sides, and names that share the prefix that the fuzzy pass compares still do.
    So a reconciliation gives the same counts as before.
    """
    check_key(key)
    length = rules.prefix_length
    return ledger.withColumns({
        "record_id": _mapped("record_id", lambda v: _digest(key, RECORD, v, 16).hex()),
        "txn_id": _transaction(key),
        "utr": _mapped("utr", lambda v: _digest(key, REFERENCE, v, 16).hex()),
        "counterparty": _mapped("counterparty", lambda v: hidden_name(key, v, length)),
    })


def hide_labels(manifest: DataFrame, key: bytes) -> DataFrame:
    """Defect labels under the pseudonyms of their transactions; the other columns stay."""
    check_key(key)
    return manifest.withColumn("txn_id", _transaction(key))
