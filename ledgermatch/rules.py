"""Matching rules, labels and defaults shared by every stage.

The string values below are part of the output contract: downstream tools
filter on them, so they must stay byte-for-byte stable.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sides of a reconciliation.
SWITCH = "SWITCH"
BANK = "BANK"
BOTH = "BOTH"

# Exception and detection classes, in the order defects are assigned.
MISSING_IN_BANK = "MISSING_IN_BANK"
MISSING_IN_SWITCH = "MISSING_IN_SWITCH"
DUPLICATE = "DUPLICATE"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
STATUS_MISMATCH = "STATUS_MISMATCH"
LATE_SETTLEMENT = "LATE_SETTLEMENT"
REFERENCE_MANGLED = "REFERENCE_MANGLED"
AMBIGUOUS = "AMBIGUOUS"

DEFECT_CLASSES = (
    MISSING_IN_BANK,
    MISSING_IN_SWITCH,
    DUPLICATE,
    AMOUNT_MISMATCH,
    STATUS_MISMATCH,
    LATE_SETTLEMENT,
    REFERENCE_MANGLED,
)

# Severities: missing money is critical, disagreements and unresolved
# candidates are high, anything else (late settlement) is medium.
CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
CRITICAL_CLASSES = (MISSING_IN_BANK, MISSING_IN_SWITCH)
HIGH_CLASSES = (AMOUNT_MISMATCH, STATUS_MISMATCH, DUPLICATE, AMBIGUOUS)

# Aging buckets of the exception queue.
AGE_0_1 = "0-1d"
AGE_2_7 = "2-7d"
AGE_8_PLUS = "8d+"

# Match reasons recorded on every accepted pair.
EXACT_REASON = "EXACT_UTR_AMOUNT_STATUS_DATE"
FUZZY_REASON = "FUZZY_AMOUNT_DATE_COUNTERPARTY_PREFIX; closest-date-then-lowest-id"

# Exception details, one per way a record ends up in the queue.
DUPLICATE_DETAIL = "repeated UTR excluded before matching"
AMOUNT_DETAIL = "same UTR with different amount"
STATUS_DETAIL = "same UTR with different status"
LATE_DETAIL = "same UTR with different settlement date"
AMBIGUOUS_DETAIL = "multiple constrained fuzzy candidates; no automatic match"
MISSING_IN_BANK_DETAIL = "switch transaction has no bank counterpart after all passes"
MISSING_IN_SWITCH_DETAIL = "bank settlement has no switch counterpart after all passes"

# File-level alarm raised when the settlement file is empty.
BANK_INPUT_EMPTY = "BANK_INPUT_EMPTY"

# Labels written by defect injection: (side, detail) per class.
INJECTION_LABELS = {
    MISSING_IN_BANK: (BANK, "bank row removed"),
    MISSING_IN_SWITCH: (SWITCH, "switch row removed"),
    AMOUNT_MISMATCH: (BANK, "bank amount increased by 1"),
    STATUS_MISMATCH: (SWITCH, "switch status changed to FAILED"),
    LATE_SETTLEMENT: (BANK, "bank settlement date shifted +1 day"),
    REFERENCE_MANGLED: (BANK, "bank UTR case-shifted or truncated"),
}
DUPLICATE_SWITCH_DETAIL = "duplicate row on switch side"
DUPLICATE_BANK_DETAIL = "duplicate row on bank side"
DUPLICATE_SUFFIX = "-DUP"

DEFAULT_RATE = 0.005


@dataclass(frozen=True)
class MatchRules:
    """Tunable thresholds of the fuzzy pass and of exception aging.

    prefix_length: leading characters (code points) of the counterparty that
        must agree between candidates.
    date_band_days: largest settlement-date distance between candidates.
    fresh_days / week_days: upper bounds of the first two aging buckets.
    """

    prefix_length: int = 16
    date_band_days: int = 1
    fresh_days: int = 1
    week_days: int = 7
