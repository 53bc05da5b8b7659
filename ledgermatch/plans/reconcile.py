"""The ordered reconciliation: duplicates, exact keys, fuzzy rescue, missing.

Each stage sees only what the earlier ones left. The whole run reduces to two
shared intermediate results, which a run writing several outputs stages as
Parquet first (:meth:`Reconciliation.stage`):

* the keyed comparison (both ledgers grouped by reference and full-outer-joined
  once), from which duplicates, exact matches, exact exceptions and the
  residuals are filters; and
* the fuzzy resolution of the residuals (per-record candidate counts and
  rank-1 candidate, computed from block aggregates, never from pairs).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators import classify, duplicates, exact, fuzzy
from ledgermatch.operators.keyed import keyed_comparison


# Codec of staged intermediate tables: written once and read back a few times
# by the same run, so fast compression beats small files.
STAGE_CODEC = "lz4"


@dataclass
class Reconciliation:
    """All stages of one reconciliation run, as lazily evaluated DataFrames.

    With columns in ``by`` it holds one run for each of their values, and every
    stage but the summary starts with these columns.
    """

    keyed: DataFrame
    as_of: str | _dt.date | None
    rules: R.MatchRules
    by: Sequence[str] = ()
    _fuzzy: fuzzy.FuzzyResolution | None = field(default=None, repr=False)

    # Duplicate and exact passes -------------------------------------------
    @property
    def duplicate_exceptions(self) -> DataFrame:
        return duplicates.duplicate_exceptions(self.keyed, self.by)

    @property
    def duplicate_keys(self) -> DataFrame:
        return duplicates.duplicate_keys(self.keyed)

    @property
    def exact_pairs(self) -> DataFrame:
        return exact.exact_pairs(self.keyed)

    @property
    def exact_matches(self) -> DataFrame:
        return exact.exact_matches(self.keyed, self.by)

    @property
    def exact_exceptions(self) -> DataFrame:
        return exact.exact_exceptions(self.keyed, self.by)

    @property
    def exact_residuals(self) -> tuple[DataFrame, DataFrame]:
        return exact.exact_residuals(self.keyed, self.by)

    # Fuzzy pass -------------------------------------------------------------
    @property
    def fuzzy(self) -> fuzzy.FuzzyResolution:
        if self._fuzzy is None:
            s, b = self.exact_residuals
            self._fuzzy = fuzzy.resolve(s, b, self.rules, self.by)
        return self._fuzzy

    @property
    def fuzzy_matches(self) -> DataFrame:
        return fuzzy.fuzzy_matches(self.fuzzy)

    @property
    def fuzzy_ambiguous(self) -> DataFrame:
        return fuzzy.fuzzy_ambiguous(self.fuzzy)

    @property
    def fuzzy_residuals(self) -> tuple[DataFrame, DataFrame]:
        return fuzzy.fuzzy_residuals(self.fuzzy)

    # Results ----------------------------------------------------------------
    @property
    def missing_exceptions(self) -> DataFrame:
        return classify.missing_exceptions(*self.fuzzy_residuals, self.by)

    @property
    def raw_exceptions(self) -> DataFrame:
        return classify.exceptions_union(
            self.duplicate_exceptions, self.exact_exceptions, self.fuzzy_ambiguous, self.missing_exceptions, by=self.by
        )

    @property
    def exceptions(self) -> DataFrame:
        return classify.exceptions_final(self.raw_exceptions, self.as_of, self.rules, self.by)

    @property
    def matches(self) -> DataFrame:
        return classify.matches_final(self.exact_matches, self.fuzzy_matches, by=self.by)

    @property
    def input_counts(self) -> DataFrame:
        """Rows ``(kind, n)``: kind 's' or 'b', n the input rows of one reference group.

        Summed, they give all input rows of each side, repeats included.
        """
        return self.keyed.select(F.lit("s").alias("kind"), F.col("s_n").alias("n")).unionByName(
            self.keyed.select(F.lit("b").alias("kind"), F.col("b_n").alias("n"))
        )

    # Staging -------------------------------------------------------
    def stage(self, path: str, include_fuzzy: bool = True) -> "Reconciliation":
        """Write the two shared intermediates as Parquet under ``path`` and
        return a reconciliation that reads them back.

        The keyed comparison is written partitioned by ``key_kind``, so each
        later stage reads only its own kind (partition pruning) and only the
        columns it needs; the fuzzy resolution is written per side. Every
        output is then planned over these tables: the ledgers are scanned and
        shuffled once however many outputs follow, and a lost executor or a
        restarted application resumes from the staged tables rather than
        from the ledgers.
        """
        spark = self.keyed.sparkSession
        base = path.rstrip("/")
        writer = {"compression": STAGE_CODEC}
        self.keyed.write.mode("overwrite").options(**writer).partitionBy("key_kind").parquet(f"{base}/keyed")
        # Read back with the known schema: no footer sampling, no inference.
        keyed = spark.read.schema(self.keyed.schema).parquet(f"{base}/keyed")
        staged = Reconciliation(keyed, self.as_of, self.rules, self.by)
        if not include_fuzzy:
            return staged
        # Both sides of the fuzzy resolution in one table, partitioned by side.
        records = staged.fuzzy.records
        records.write.mode("overwrite").options(**writer).partitionBy("side").parquet(f"{base}/fuzzy")
        staged._fuzzy = fuzzy.FuzzyResolution(spark.read.schema(records.schema).parquet(f"{base}/fuzzy"), self.by)
        return staged


def reconcile(
    switch: DataFrame,
    bank: DataFrame,
    as_of: str | _dt.date | None = None,
    rules: R.MatchRules = R.MatchRules(),
    columns: list[str] | None = None,
    by: Sequence[str] = (),
) -> Reconciliation:
    """Build the reconciliation of two normalized ledgers (nothing runs yet).

    ``as_of`` pins the aging date of the exception queue; ``None`` means today.
    ``columns`` limits the ledger columns carried through the keyed
    comparison, for callers that only read the duplicate and exact passes
    (for example :data:`ledgermatch.operators.keyed.PAIR_COLUMNS`); the fuzzy
    pass and the residuals need every column. Columns in ``by``, which both ledgers
    then have besides, keep several reconciliations in one plan apart.
    """
    return Reconciliation(keyed_comparison(switch, bank, columns, by), as_of, rules, by)


def run_summary(input_counts: DataFrame, matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """The one-row run summary.

    switch_rows, bank_rows, match_rows, exception_rows; match_rate (matches
    over switch rows, 0.0 without switch rows); per_class_counts (rows per
    non-NULL detected class over both outputs, keys ascending); and
    file_level_alarm (BANK_INPUT_EMPTY when the bank file has no rows).

    ``input_counts`` holds rows ``(kind, n)`` with kind 's' or 'b'. Everything
    is one grouped count over a tagged union, reduced twice more over at most
    a few rows per class, so each input is scanned once and nothing is joined.
    """
    null_cls = F.lit(None).cast("string").alias("cls")
    tagged = (
        input_counts.select("kind", null_cls, F.col("n").cast("bigint").alias("n"))
        .unionByName(matches.select(F.lit("m").alias("kind"), F.col("detected_class").alias("cls"), F.lit(1).cast("bigint").alias("n")))
        .unionByName(exceptions.select(F.lit("e").alias("kind"), F.col("detected_class").alias("cls"), F.lit(1).cast("bigint").alias("n")))
    )
    kind = F.col("kind")
    per_kind = tagged.groupBy("kind", "cls").agg(F.sum("n").alias("n"))
    per_class = per_kind.groupBy(
        F.when(kind.isin("m", "e"), F.lit("o")).otherwise(kind).alias("grp"), "cls"
    ).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(kind == "m", F.col("n"))).alias("m"),
        F.sum(F.when(kind == "e", F.col("n"))).alias("e"),
    )
    grp = F.col("grp")
    totals = per_class.agg(
        F.coalesce(F.sum(F.when(grp == "s", F.col("n"))), F.lit(0)).cast("bigint").alias("switch_rows"),
        F.coalesce(F.sum(F.when(grp == "b", F.col("n"))), F.lit(0)).cast("bigint").alias("bank_rows"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("match_rows"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("exception_rows"),
        F.array_sort(
            F.collect_list(
                F.when((grp == "o") & F.col("cls").isNotNull(), F.struct(F.col("cls"), F.col("n").cast("bigint")))
            )
        ).alias("entries"),
    )
    return totals.select(
        "switch_rows",
        "bank_rows",
        "match_rows",
        "exception_rows",
        F.when(F.col("switch_rows") == 0, F.lit(0.0))
        .otherwise(F.col("match_rows").cast("double") / F.col("switch_rows").cast("double"))
        .alias("match_rate"),
        F.map_from_entries("entries").cast("map<string,bigint>").alias("per_class_counts"),
        F.when(F.col("bank_rows") == 0, F.lit(R.BANK_INPUT_EMPTY)).alias("file_level_alarm"),
    )
