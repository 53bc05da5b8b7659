"""Reading and normalizing ledger files.

A ledger is one row per record as one side delivered it. Normalizing only
projects and casts: keys stay case- and blank-sensitive, nothing is trimmed or
filtered, NULLs stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine ledger columns and their types, in output order.
LEDGER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("record_id", T.StringType()),
    ("txn_id", T.LongType()),
    ("utr", T.StringType()),
    ("amount_minor", T.LongType()),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("counterparty", T.StringType()),
    ("txn_time", T.TimestampNTZType()),
    ("settlement_date", T.DateType()),
]
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_COLUMNS])
LEDGER_NAMES = [n for n, _ in LEDGER_COLUMNS]

_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read one ledger with the file's own schema and normalize it.

    An absent path fails at once (Spark raises on a missing input path); a
    zero-row file is valid. The file schema is not imposed on the reader, so
    a missing column is an error rather than a column of NULLs.
    """
    return normalize(spark.read.parquet(path))


def normalize(raw: DataFrame) -> DataFrame:
    """Project onto the nine ledger columns with their fixed types.

    Extra columns are dropped; a missing column raises ``AnalysisException``.
    Integer columns that arrive as floating or decimal values are rounded half
    away from zero before the cast; a fractional string fails the cast (ANSI).
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name, target in LEDGER_COLUMNS:
        c = F.col(name)
        if isinstance(target, T.LongType) and isinstance(fields.get(name), _FRACTIONAL):
            c = F.round(c, 0)
        cols.append(c.cast(target).alias(name) if fields.get(name) != target else c)
    return raw.select(*cols)


def scan_ledgers(spark: SparkSession, switch_path: str, bank_path: str) -> tuple[DataFrame, DataFrame]:
    """Read and normalize the switch ledger and the bank settlement file."""
    return read_ledger(spark, switch_path), read_ledger(spark, bank_path)


def tag_side(df: DataFrame, side: str) -> DataFrame:
    """Prefix a ledger with a literal ``side`` column."""
    return df.select(F.lit(side).alias("side"), *df.columns)
