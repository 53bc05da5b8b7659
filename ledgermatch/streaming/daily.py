"""Landing by landing reconciliation with standing result tables.

A landing looks again only at what it can change: references that its rows bring
or bring back, and open items, which the fuzzy pass compares anew each time. So a
partner that comes late replaces a provisional fuzzy match, a late copy turns a
match into a duplicate, and after each landing the tables equal a batch run over
all rows so far, while what is settled is neither shuffled nor written again.

Under ``root``, each with a folder ``landed_on=<day>`` for what that landing added:

* ``rows``: the delivered rows of both sides,
* ``again``: hashes of earlier references that came again, whose results it replaces,
* ``open``: all rows without an exact partner after that landing, with their candidates,
* ``matches`` and ``exceptions``: results settled by reference in that landing, and
  the provisional ones of all its open rows,
* ``landings``: one row.

Landings go in the order of their days. A landing writes only its own folders and
replaces them, so it may run again after a failure. Later ones build on all of them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators import fuzzy
from ledgermatch.operators.classify import exceptions_final, exceptions_union, matches_final
from ledgermatch.operators.exact import MATCH_COLUMNS, RAW_EXCEPTION_COLUMNS
from ledgermatch.plans.reconcile import Reconciliation, reconcile
from ledgermatch.sources.ledgers import LEDGER_NAMES


def _hash(*references: str) -> F.Column:
    """A short stand-in for the first reference that isn't NULL. If two share one, both are looked at again."""
    return F.xxhash64(F.coalesce(*references))


def _both_sides(switch: DataFrame, bank: DataFrame) -> DataFrame:
    sides = [df.select(F.lit(s).alias("side"), *LEDGER_NAMES) for df, s in ((switch, R.SWITCH), (bank, R.BANK))]
    return sides[0].unionByName(sides[1])


def _one_side(rows: DataFrame, side: str) -> DataFrame:
    return rows.where(F.col("side") == side).select(*LEDGER_NAMES)


@dataclass
class DailyReconciler:
    """Standing match and exception tables under ``root``, advanced per landing."""

    root: str
    as_of: str | _dt.date | None = None
    rules: R.MatchRules = R.MatchRules()

    def _path(self, table: str, day: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/landed_on={day}"

    def _write(self, df: DataFrame, table: str, day: str) -> DataFrame:
        path = self._path(table, day)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        """What all landings wrote, with ``landed_on``."""
        rows = spark.read.parquet(f"{self.root.rstrip('/')}/{table}")
        return rows.withColumn("landed_on", F.col("landed_on").cast("date"))

    def land(
        self, spark: SparkSession, day: str, switch_rows: DataFrame, bank_rows: DataFrame, previous: str | None
    ) -> None:
        """Add the rows that came on ``day`` to what stood after ``previous`` (None before the first)."""
        rows = _both_sides(switch_rows, bank_rows).withColumn("ref", _hash("utr"))
        rows = self._write(rows, "rows", day)
        again = rows.select("ref").limit(0)
        if previous is not None:
            before = self._read(spark, "rows").where(F.col("landed_on") <= F.lit(previous).cast("date"))
            seen = rows.select("ref", F.lit(True).alias("new")).union(before.select("ref", F.lit(False)))
            again = seen.groupBy("ref").agg(F.bool_or("new").alias("came"), F.bool_and("new").alias("first"))
            again = again.where("came and not first").select("ref")
        again = self._write(again, "again", day)
        if previous is not None:
            rows = rows.unionByName(before.join(again, "ref", "left_semi").select(*rows.columns))
        run = reconcile(_one_side(rows, R.SWITCH), _one_side(rows, R.BANK), self.as_of, self.rules)
        run = run.stage(self._path("stage", day), include_fuzzy=False)
        left = _both_sides(*run.exact_residuals)
        if previous is not None:
            carried = spark.read.parquet(self._path("open", previous)).withColumn("ref", _hash("utr"))
            left = left.unionByName(carried.join(again, "ref", "left_anti").select(*left.columns))
        found = fuzzy.resolve(_one_side(left, R.SWITCH), _one_side(left, R.BANK), self.rules)
        found = fuzzy.FuzzyResolution(self._write(found.records, "open", day))
        self._write_results(Reconciliation(run.keyed, self.as_of, self.rules, _fuzzy=found), day)
        self._write(spark.range(1), "landings", day)

    def _write_results(self, run: Reconciliation, day: str) -> None:
        settled, provisional = F.lit(True).alias("settled"), F.lit(False).alias("settled")
        matches = matches_final(run.exact_matches).select("*", settled)
        self._write(matches.union(matches_final(run.fuzzy_matches).select("*", provisional)), "matches", day)
        exceptions = exceptions_union(run.duplicate_exceptions, run.exact_exceptions).select("*", settled)
        still_open = exceptions_union(run.fuzzy_ambiguous, run.missing_exceptions).select("*", provisional)
        self._write(exceptions.union(still_open), "exceptions", day)

    def _standing(self, spark: SparkSession, table: str, day: str) -> DataFrame:
        until = F.col("landed_on") <= F.lit(day).cast("date")
        replaced = self._read(spark, "again").where(until).groupBy("ref").agg(F.max("landed_on").alias("replaced_on"))
        rows = self._read(spark, table).where(until).withColumn("ref", _hash("switch_utr", "bank_utr"))
        settled = rows.where("settled").join(replaced, "ref", "left").where("replaced_on is null or landed_on >= replaced_on")
        provisional = rows.where(~F.col("settled") & (F.col("landed_on") == F.lit(day).cast("date")))
        return settled.drop("replaced_on").unionByName(provisional)

    def matches(self, spark: SparkSession, day: str) -> DataFrame:
        """All matches as they stood after the landing of ``day``."""
        return self._standing(spark, "matches", day).select(*MATCH_COLUMNS)

    def exceptions(self, spark: SparkSession, day: str) -> DataFrame:
        """The exception queue as it stood after the landing of ``day``."""
        raw = self._standing(spark, "exceptions", day).select(*RAW_EXCEPTION_COLUMNS)
        return exceptions_final(raw, self.as_of, self.rules)

    def landing_summary(self, spark: SparkSession) -> DataFrame:
        """Rows of both standing tables after each landing.

        Each result is read once and counted by the landings between which it stood.
        """
        # At most one entry per landing.
        replaced = self._read(spark, "again").groupBy("ref").agg(F.collect_set("landed_on").alias("replaced_on"))
        ref = _hash("switch_utr", "bank_utr").alias("ref")
        results = [
            self._read(spark, t).select(F.lit(t).alias("what"), "landed_on", "settled", ref)
            for t in ("matches", "exceptions")
        ]
        rows = results[0].union(results[1])
        until = F.array_min(F.filter("replaced_on", lambda d: d > F.col("landed_on"))).alias("until")
        stood = (
            rows.where("settled").join(replaced, "ref", "left").select("what", "landed_on", "settled", until)
            .union(rows.where("not settled").select("what", "landed_on", "settled", F.lit(None).cast("date")))
            .groupBy("what", F.col("landed_on").alias("since"), "settled", "until").agg(F.count("*").alias("n"))
        )
        day = F.col("landed_on")
        later = F.col("settled") & (day > F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
        count = lambda t: F.sum(F.when(F.col("what") == t, F.col("n")).otherwise(0))
        return self._read(spark, "landings").join(F.broadcast(stood), (day == F.col("since")) | later).groupBy("landed_on").agg(
            count("matches").alias("match_rows"), count("exceptions").alias("exception_rows")
        )
