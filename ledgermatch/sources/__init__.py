"""Readers and writers: Parquet ledgers in, Parquet results and JSON reports out."""

from ledgermatch.sources.ledgers import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    normalize,
    read_ledger,
    scan_ledgers,
)

__all__ = ["LEDGER_COLUMNS", "LEDGER_SCHEMA", "normalize", "read_ledger", "scan_ledgers"]
