"""Writing and reading the outputs of a run.

Layout of an output folder::

    <out>/matches/        ZSTD Parquet, the matches of the run
    <out>/exceptions/     ZSTD Parquet, the exception queue
    <out>/summary/        JSON, the one-row run summary (written last)
    <out>/verification/   JSON, the scoring report of those outputs
    <out>/_stage/         Parquet, intermediate tables shared by the outputs

Every write replaces the folder's previous contents (save mode overwrite),
and nothing is deleted by hand.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgermatch.operators.scoring import REPORT_SCHEMA

MATCHES = "matches"
EXCEPTIONS = "exceptions"
SUMMARY = "summary"
VERIFICATION = "verification"
STAGE = "_stage"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("switch_rows", T.LongType()),
        T.StructField("bank_rows", T.LongType()),
        T.StructField("match_rows", T.LongType()),
        T.StructField("exception_rows", T.LongType()),
        T.StructField("match_rate", T.DoubleType()),
        T.StructField("per_class_counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("file_level_alarm", T.StringType()),
    ]
)


def output_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, path: str) -> None:
    """Write a DataFrame as ZSTD Parquet, replacing what the folder held."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def sink_results(matches: DataFrame, exceptions: DataFrame, out_dir: str) -> None:
    """Write matches and the exception queue, in no set row order.

    Both are written at once, so tasks of one fill the cores that the other leaves idle.
    """
    with ThreadPoolExecutor(2) as pool:
        writes = [
            pool.submit(write_table, df, output_path(out_dir, name)) for name, df in ((MATCHES, matches), (EXCEPTIONS, exceptions))
        ]
    for write in writes:
        write.result()


def write_report(report: DataFrame, path: str) -> None:
    """Write a small report as one JSON document with NULL fields kept.

    Reports are one row, so they are gathered into a single file.
    """
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def clear_report(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace a report with an empty one, so a stale report is never read as current."""
    write_report(spark.createDataFrame([], schema), path)


def read_results(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the matches and exceptions of a run; an absent folder is an error."""
    return spark.read.parquet(output_path(out_dir, MATCHES)), spark.read.parquet(output_path(out_dir, EXCEPTIONS))


__all__ = [
    "EXCEPTIONS",
    "MATCHES",
    "REPORT_SCHEMA",
    "STAGE",
    "SUMMARY",
    "SUMMARY_SCHEMA",
    "VERIFICATION",
    "clear_report",
    "output_path",
    "read_report",
    "read_results",
    "sink_results",
    "write_report",
    "write_table",
]
