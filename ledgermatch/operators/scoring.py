"""Scoring detections against labelled defects, per class.

Only ``(txn_id, class)`` pairs are compared; side and detail may differ
between a label and a detection. Both sets are de-duplicated first, so a
defect logged twice or detected twice counts once. A detection with a NULL
transaction id can never be confirmed and counts as a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_TYPE = T.StructType(
    [
        T.StructField("expected", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("true_positives", T.LongType()),
        T.StructField("false_positives", T.LongType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("per_class", T.MapType(T.StringType(), METRICS_TYPE)),
        T.StructField("total_false_positives", T.LongType()),
        T.StructField("passes", T.BooleanType()),
    ]
)


def expected_defects(manifest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(txn_id, defect_class)`` of the labels."""
    return manifest.select(*by, "txn_id", "defect_class").distinct()


def detected_defects(matches: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(txn_id, defect_class)`` with a non-NULL class over both outputs."""
    found = [*by, "txn_id", "detected_class"]
    stacked = matches.select(*found).unionByName(exceptions.select(*found))
    return (
        stacked.where(F.col("detected_class").isNotNull())
        .select(*by, "txn_id", F.col("detected_class").alias("defect_class"))
        .distinct()
    )


def class_confusion(expected: DataFrame, detected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: expected, actual, true and false positives, sorted by class.

    One full outer join on ``(txn_id, class)`` with presence flags replaces a
    correlated count per class; both inputs are already distinct and
    partitioned on those columns, so the join adds no exchange.
    """
    keys = [*by, "txn_id", "defect_class"]
    e = expected.select(*(F.col(c).alias(f"e_{c}") for c in keys), F.lit(True).alias("e_hit"))
    d = detected.select(*(F.col(c).alias(f"d_{c}") for c in keys), F.lit(True).alias("d_hit"))
    j = e.join(d, [e[f"e_{c}"] == d[f"d_{c}"] for c in keys], "full_outer")
    both = F.col("e_hit").isNotNull() & F.col("d_hit").isNotNull()
    return (
        j.groupBy(*(F.coalesce(f"e_{c}", f"d_{c}").alias(c) for c in [*by, "defect_class"]))
        .agg(
            F.count("e_hit").alias("expected"),
            F.count("d_hit").alias("actual"),
            F.count(F.when(both, F.lit(1))).alias("true_positives"),
        )
        .withColumn("false_positives", F.col("actual") - F.col("true_positives"))
        .orderBy(*by, "defect_class")
    )


def class_precision_recall(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds recall (1.0 with nothing expected) and precision (with no detections:
    1.0 if nothing was expected, else 0.0)."""
    tp = F.col("true_positives").cast("double")
    return confusion.select(
        *by,
        "defect_class",
        "expected",
        "actual",
        "true_positives",
        "false_positives",
        F.when(F.col("expected") == 0, F.lit(1.0)).otherwise(tp / F.col("expected")).alias("recall"),
        F.when(F.col("actual") > 0, tp / F.col("actual"))
        .when(F.col("expected") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("precision"),
    )


def verification_gate(metrics: DataFrame) -> DataFrame:
    """One row: class_count, total_false_positives and passes.

    Passes when every class has recall 1.0 and there are no false positives;
    with no classes at all it passes.
    """
    return metrics.agg(
        F.count(F.lit(1)).alias("class_count"),
        F.coalesce(F.sum("false_positives"), F.lit(0)).cast("bigint").alias("total_false_positives"),
        F.coalesce(F.bool_and(F.col("recall") == 1.0), F.lit(True)).alias("_all_found"),
    ).select(
        "class_count",
        "total_false_positives",
        (F.col("_all_found") & (F.col("total_false_positives") == 0)).alias("passes"),
    )


def verification_report(metrics: DataFrame) -> DataFrame:
    """One row: per_class (class -> six metrics, keys ascending),
    total_false_positives and passes."""
    entry = F.struct(
        F.col("defect_class"),
        F.struct(
            F.col("expected").cast("bigint").alias("expected"),
            F.col("actual").cast("bigint").alias("actual"),
            F.col("true_positives").cast("bigint").alias("true_positives"),
            F.col("false_positives").cast("bigint").alias("false_positives"),
            F.col("recall").alias("recall"),
            F.col("precision").alias("precision"),
        ),
    )
    return metrics.agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("per_class"),
        F.coalesce(F.sum("false_positives"), F.lit(0)).cast("bigint").alias("total_false_positives"),
        F.coalesce(F.bool_and(F.col("recall") == 1.0), F.lit(True)).alias("_all_found"),
    ).select(
        F.col("per_class").cast(REPORT_SCHEMA["per_class"].dataType).alias("per_class"),
        "total_false_positives",
        (F.col("_all_found") & (F.col("total_false_positives") == 0)).alias("passes"),
    )


def class_confusion_matrix(expected: DataFrame, detected: DataFrame) -> DataFrame:
    """Labelled class crossed with detected class per transaction.

    Transactions are joined on ``txn_id`` alone; a transaction carries at most
    a handful of classes, so the per-transaction cross product is bounded by
    the number of classes. Detections without a transaction id are left out.
    """
    e = expected.where(F.col("txn_id").isNotNull()).select(
        F.col("txn_id").alias("e_txn"), F.col("defect_class").alias("expected_class")
    )
    d = detected.where(F.col("txn_id").isNotNull()).select(
        F.col("txn_id").alias("d_txn"), F.col("defect_class").alias("detected_class")
    )
    j = e.join(d, e["e_txn"] == d["d_txn"], "full_outer")
    return (
        j.select(F.coalesce("e_txn", "d_txn").alias("txn_id"), "expected_class", "detected_class")
        .groupBy("expected_class", "detected_class")
        .agg(F.countDistinct("txn_id").alias("txn_count"))
    )
