"""Seeded, labelled defect injection into a trusted ledger.

Given any clean ledger with a unique ``txn_id``, these operators pick disjoint
sets of transactions of exact sizes, copy every transaction into a switch view
and a bank view, damage the views according to each transaction's class and
label every defect. Scoring a reconciliation of the damaged views against the
labels measures the matching rules on that data.

All randomness comes from :func:`ledgermatch.functions.seeded_hash` of the
row's own ``txn_id``, so the same seed and input give the same rows whatever
the partitioning or cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import seeded_hash

CLEAN_COLUMNS = [
    "txn_id",
    "utr",
    "amount_minor",
    "currency",
    "status",
    "counterparty",
    "txn_time",
    "settlement_date",
]
VIEW_COLUMNS = ["side", "record_id", *CLEAN_COLUMNS, "defect_class"]
LEDGER_ORDER = ["record_id", *CLEAN_COLUMNS]

# Synthetic ledger layout: the first transaction time, the spacing between
# consecutive ids, and the ranges of the seeded parts.
SYNTH_START = "2024-01-01 08:00:00"
SYNTH_STEP_SECONDS = 73
SYNTH_JITTER_SECONDS = 60
SYNTH_AMOUNT_MIN = 100
SYNTH_AMOUNT_MAX = 499_999

# Ranking for exact quotas works in 2**16 hash buckets; only bucket sizes
# (at most this many rows) are ever gathered or broadcast.
RANK_BUCKET_BITS = 16
HASH_BITS = 60


def synthesize_ledger(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """A clean ledger for ids 1..count with seeded times, amounts and currencies.

    utr is ``UTR-<seed as 8 upper-case hex>-<id as 9 digits>-CHK<id*7919 mod 1e6>``,
    counterparty ``CP<id as 12 digits>-PAYMENTS``, status SETTLED. The time is
    the start plus 73 s per id plus 0-59 seeded seconds; the settlement date
    is its date; the amount is seeded in 100..499999; a quarter of the rows
    (by seed) are USD, the rest INR.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    tid = F.col("id")
    jitter = F.pmod(seeded_hash(seed, "txn_time", tid), F.lit(SYNTH_JITTER_SECONDS))
    seconds = tid * SYNTH_STEP_SECONDS + jitter
    txn_time = F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(F.lit(SYNTH_START)))
    amount = F.lit(SYNTH_AMOUNT_MIN) + F.pmod(
        seeded_hash(seed, "amount", tid), F.lit(SYNTH_AMOUNT_MAX - SYNTH_AMOUNT_MIN + 1)
    )
    usd = F.pmod(seeded_hash(seed, "currency", tid), F.lit(4)) == 0
    return spark.range(1, count + 1).select(
        tid.alias("txn_id"),
        F.format_string("UTR-%08X-%09d-CHK%06d", F.lit(seed), tid, F.pmod(tid * 7919, F.lit(1_000_000))).alias("utr"),
        amount.cast("bigint").alias("amount_minor"),
        F.when(usd, F.lit("USD")).otherwise(F.lit("INR")).alias("currency"),
        F.lit("SETTLED").alias("status"),
        F.format_string("CP%012d-PAYMENTS", tid).alias("counterparty"),
        txn_time.alias("txn_time"),
        txn_time.cast("date").alias("settlement_date"),
    )


def defect_quotas(row_count: int, rates: dict[str, float] | None = None) -> dict[str, int]:
    """Exact defect count per class: ``floor(row_count * rate)`` in double arithmetic.

    Classes not given keep the default rate. Unknown classes, rates outside
    0..1 and quotas summing past the row count are errors.
    """
    merged = {c: R.DEFAULT_RATE for c in R.DEFECT_CLASSES}
    for name, rate in (rates or {}).items():
        if name not in merged:
            raise ValueError(f"unknown defect class: {name}")
        if not 0.0 <= float(rate) <= 1.0:
            raise ValueError(f"rate for {name} must be within 0..1, got {rate}")
        merged[name] = float(rate)
    quotas = {c: int(row_count * merged[c]) for c in R.DEFECT_CLASSES}
    if sum(quotas.values()) > row_count:
        raise ValueError(f"defect quotas sum to {sum(quotas.values())}, more than {row_count} rows")
    return quotas


def rank_for_defects(ledger: DataFrame, total: int, seed: int) -> DataFrame:
    """Every ledger row plus ``_rank``, its place from 1 in a seeded random order.

    Rows past ``total`` may have a NULL rank. The global rank is computed without
    a single-partition window: rows fall into hash buckets by the hash's leading
    bits; bucket sizes (a bounded table) give each bucket's starting rank; only
    rows of buckets that start inside ``total`` are shuffled and ranked within
    their bucket. Ties go by ``txn_id``.
    """
    h = seeded_hash(seed, "defect", F.col("txn_id"))
    rows = ledger.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - RANK_BUCKET_BITS))
    sizes = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    placed = rows.join(F.broadcast(starts), "_bucket", "inner")
    needed = F.col("_start") < F.lit(total)
    ranked = placed.where(needed).withColumn(
        "_rank",
        F.col("_start") + F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", "txn_id")),
    )
    rest = placed.where(~needed).withColumn("_rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("_h", "_bucket", "_start")


def class_at_rank(quotas: dict[str, int]) -> F.Column:
    """The defect class of a row by its ``_rank``: the first ``quotas[c]`` ranks go to
    the first class, the next ones to the second, and so on; NULL past the last."""
    upper, cls = 0, F.lit(None).cast("string")
    for name in R.DEFECT_CLASSES:
        cls = F.when((F.col("_rank") > upper) & (F.col("_rank") <= upper + quotas[name]), F.lit(name)).otherwise(cls)
        upper += quotas[name]
    return cls


def assign_defects(ledger: DataFrame, quotas: dict[str, int], seed: int) -> DataFrame:
    """Every ledger row plus ``defect_class``: exactly ``quotas[c]`` rows per class,
    in a seeded random order that is the same for all quotas."""
    ranked = rank_for_defects(ledger, sum(quotas.values()), seed)
    return ranked.withColumn("defect_class", class_at_rank(quotas)).drop("_rank")


def split_views(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Two rows per transaction: SWITCH with ``S-<id>``, BANK with ``B-<id>`` (12 digits)."""
    cls = F.col("defect_class") if "defect_class" in ledger.columns else F.lit(None).cast("string")

    def view(side: str, letter: str) -> DataFrame:
        return ledger.select(
            *by,
            F.lit(side).alias("side"),
            F.format_string(f"{letter}-%012d", F.col("txn_id")).alias("record_id"),
            *CLEAN_COLUMNS,
            cls.alias("defect_class"),
        )

    return view(R.SWITCH, "S").unionByName(view(R.BANK, "B"))


def _is(side: str, cls: str) -> F.Column:
    return (F.col("side") == F.lit(side)) & F.col("defect_class").eqNullSafe(F.lit(cls))


def duplicate_side(seed: int) -> F.Column:
    """The side that receives the extra copy of a DUPLICATE transaction (seeded coin)."""
    heads = F.pmod(seeded_hash(seed, "duplicate_side", F.col("txn_id")), F.lit(2)) == 0
    return F.when(heads, F.lit(R.SWITCH)).otherwise(F.lit(R.BANK))


def inject_missing(views: DataFrame) -> DataFrame:
    """Drop the bank row of MISSING_IN_BANK and the switch row of MISSING_IN_SWITCH."""
    return views.where(~(_is(R.BANK, R.MISSING_IN_BANK) | _is(R.SWITCH, R.MISSING_IN_SWITCH)))


def inject_duplicates(views: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``-DUP`` copy of each DUPLICATE transaction's row on the coin's side."""
    copy = F.col("defect_class").eqNullSafe(F.lit(R.DUPLICATE)) & (F.col("side") == duplicate_side(seed))
    suffixes = F.when(copy, F.array(F.lit(""), F.lit(R.DUPLICATE_SUFFIX))).otherwise(F.array(F.lit("")))
    return views.withColumn("_suffix", F.explode(suffixes)).select(
        *by,
        "side",
        F.concat(F.col("record_id"), F.col("_suffix")).alias("record_id"),
        *CLEAN_COLUMNS,
        "defect_class",
    )


def inject_amount_mismatch(views: DataFrame) -> DataFrame:
    """Raise the bank amount of AMOUNT_MISMATCH transactions by one minor unit."""
    hit = _is(R.BANK, R.AMOUNT_MISMATCH)
    return views.withColumn("amount_minor", F.when(hit, F.col("amount_minor") + 1).otherwise(F.col("amount_minor")))


def inject_status_mismatch(views: DataFrame) -> DataFrame:
    """Set the switch status of STATUS_MISMATCH transactions to FAILED."""
    hit = _is(R.SWITCH, R.STATUS_MISMATCH)
    return views.withColumn("status", F.when(hit, F.lit("FAILED")).otherwise(F.col("status")))


def inject_late_settlement(views: DataFrame) -> DataFrame:
    """Move the bank settlement date of LATE_SETTLEMENT transactions one day later."""
    hit = _is(R.BANK, R.LATE_SETTLEMENT)
    return views.withColumn(
        "settlement_date", F.when(hit, F.date_add("settlement_date", 1)).otherwise(F.col("settlement_date"))
    )


def inject_mangled_reference(views: DataFrame) -> DataFrame:
    """Damage the bank reference of REFERENCE_MANGLED transactions: lower-case it
    for even ids, drop its last four characters for odd ids."""
    hit = _is(R.BANK, R.REFERENCE_MANGLED)
    utr = F.col("utr")
    cut = F.left(utr, F.greatest(F.length(utr) - 4, F.lit(0)))
    mangled = F.when(F.pmod(F.col("txn_id"), F.lit(2)) == 0, F.lower(utr)).otherwise(cut)
    return views.withColumn("utr", F.when(hit, mangled).otherwise(utr))


def inject_all(views: DataFrame, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """Apply every injection to views carrying their defect classes.

    Views may hold several sets of defects, told apart by the columns in ``by``.
    """
    steps = [
        inject_missing,
        lambda v: inject_duplicates(v, seed, by),
        inject_amount_mismatch,
        inject_status_mismatch,
        inject_late_settlement,
        inject_mangled_reference,
    ]
    return reduce(lambda v, step: step(v), steps, views).select(*by, *VIEW_COLUMNS)


def defect_manifest(assigned: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Labels and their count per class.

    One label per transaction with a class: txn_id, defect_class, side, detail.
    Classes without labels count zero.
    """
    side = F.lit(None).cast("string")
    detail = F.lit(None).cast("string")
    cls = F.col("defect_class")
    for name, (s, d) in R.INJECTION_LABELS.items():
        side = F.when(cls == F.lit(name), F.lit(s)).otherwise(side)
        detail = F.when(cls == F.lit(name), F.lit(d)).otherwise(detail)
    coin = duplicate_side(seed)
    side = F.when(cls == F.lit(R.DUPLICATE), coin).otherwise(side)
    detail = F.when(
        cls == F.lit(R.DUPLICATE),
        F.when(coin == F.lit(R.SWITCH), F.lit(R.DUPLICATE_SWITCH_DETAIL)).otherwise(F.lit(R.DUPLICATE_BANK_DETAIL)),
    ).otherwise(detail)
    labels = assigned.where(cls.isNotNull()).select("txn_id", "defect_class", side.alias("side"), detail.alias("detail"))
    return labels, class_counts(assigned.sparkSession, labels)


def class_counts(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Labels per class, every class present (zero when none)."""
    classes = spark.createDataFrame([(c,) for c in R.DEFECT_CLASSES], "defect_class string")
    counts = manifest.groupBy("defect_class").agg(F.count(F.lit(1)).alias("defect_count"))
    return classes.join(counts, "defect_class", "left").select(
        "defect_class", F.coalesce(F.col("defect_count"), F.lit(0)).cast("bigint").alias("defect_count")
    )


@dataclass
class LabelledLedgers:
    """Damaged views of a clean ledger and the labels of their defects."""

    switch: DataFrame
    bank: DataFrame
    manifest: DataFrame
    counts: DataFrame
    quotas: dict[str, int]


def generate_labelled(
    spark: SparkSession,
    clean: DataFrame,
    rates: dict[str, float] | None = None,
    seed: int = 42,
    stage_dir: str | None = None,
) -> LabelledLedgers:
    """Assign, split, damage and label a clean ledger.

    Rates are validated before anything runs; the row count is the one action
    needed up front, to turn rates into exact quotas. With ``stage_dir`` the
    ledger with its classes is written there once, and views and labels read it.
    """
    quotas = defect_quotas(clean.count(), rates)
    assigned = assign_defects(clean.select(*CLEAN_COLUMNS), quotas, seed)
    if stage_dir:
        assigned.write.mode("overwrite").option("compression", "zstd").parquet(stage_dir)
        assigned = spark.read.schema(assigned.schema).parquet(stage_dir)
    views = inject_all(split_views(assigned), seed)
    switch = views.where(F.col("side") == R.SWITCH).select(*LEDGER_ORDER)
    bank = views.where(F.col("side") == R.BANK).select(*LEDGER_ORDER)
    manifest, counts = defect_manifest(assigned, seed)
    return LabelledLedgers(switch, bank, manifest, counts, quotas)


def write_dataset(labelled: LabelledLedgers, ledger_dir: str, manifest_dir: str) -> dict[str, str]:
    """Write both views sorted by record_id and the manifest sorted by (txn_id,
    defect_class), ZSTD Parquet, the manifest in its own folder.

    Range partitioning keeps the sort distributed: each task sorts one key
    range and part files follow key order.
    """
    paths = {
        "switch": f"{ledger_dir.rstrip('/')}/switch_ledger",
        "bank": f"{ledger_dir.rstrip('/')}/bank_settlement",
        "manifest": f"{manifest_dir.rstrip('/')}/defect_manifest",
    }
    for name, df, keys in (
        ("switch", labelled.switch, ["record_id"]),
        ("bank", labelled.bank, ["record_id"]),
        ("manifest", labelled.manifest, ["txn_id", "defect_class"]),
    ):
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite").option(
            "compression", "zstd"
        ).parquet(paths[name])
    return paths


def sorted_in_files(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """One row: rows read back, and whether they are in ascending key order when
    read file by file (part files in name order, rows in file order)."""
    df = spark.read.parquet(path).select(*keys, "_metadata.file_name", "_metadata.row_index")
    key = F.struct(*keys)
    within = Window.partitionBy("file_name").orderBy("row_index")
    steps = df.select("file_name", key.alias("k"), F.lag(key).over(within).alias("prev"))
    per_file = steps.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prev") > F.col("k"), F.lit(1))).alias("breaks"),
        F.min("k").alias("lo"),
        F.max("k").alias("hi"),
    )
    across = Window.orderBy("file_name")
    files = per_file.select("rows", "breaks", "lo", F.lag("hi").over(across).alias("prev_hi"))
    return files.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(
            F.bool_and((F.col("breaks") == 0) & (F.col("prev_hi").isNull() | (F.col("prev_hi") <= F.col("lo")))),
            F.lit(True),
        ).alias("sorted"),
    )


__all__ = [
    "LabelledLedgers",
    "assign_defects",
    "class_counts",
    "defect_manifest",
    "defect_quotas",
    "generate_labelled",
    "inject_all",
    "inject_amount_mismatch",
    "inject_duplicates",
    "inject_late_settlement",
    "inject_mangled_reference",
    "inject_missing",
    "inject_status_mismatch",
    "sorted_in_files",
    "split_views",
    "synthesize_ledger",
    "write_dataset",
]

