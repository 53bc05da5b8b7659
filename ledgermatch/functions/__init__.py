"""Column expressions built only from Spark's built-in functions."""

from ledgermatch.functions.expressions import (
    aging_bucket,
    counterparty_prefix,
    day_distance,
    differs,
    seeded_hash,
    severity_of,
)

__all__ = [
    "aging_bucket",
    "counterparty_prefix",
    "day_distance",
    "differs",
    "seeded_hash",
    "severity_of",
]
