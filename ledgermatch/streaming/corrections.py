"""Keep results right while later deliveries of ledger records stream in.

Two streams bring late, re-sent and corrected records. Their state is the last
version of each record, so a version that comes after a later one changes nothing.
For each micro-batch, only rows that its records can affect are reconciled again
(see :mod:`ledgermatch.operators.affected`). The results go to a log:

    <out>/log/<table>/batch=<id>/

with tables ``versions`` (last versions of the batch's records), ``touched``
(records whose results are new), ``matches``, ``exceptions`` and ``leftovers``.
A result stands until a later batch touches the record it names; that is how
overturned results are withdrawn. The delivered ledgers are batch -1. A batch
writes only its own folders and reads only earlier ones, so it may run again
after a failure, and the stream's checkpoint tells which batches are done.

``stage``, ``rows`` and ``slice`` hold what a batch works on, and nothing reads them later.

:meth:`CorrectedResults.publish` writes what stands to ``<out>/matches`` and
``<out>/exceptions``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch import rules as R
from ledgermatch.operators.affected import RECORD, drawn_in, sharing, touched_rows
from ledgermatch.plans.reconcile import Reconciliation, reconcile
from ledgermatch.session import path_exists
from ledgermatch.sources import results as io
from ledgermatch.sources.ledgers import LEDGER_NAMES, LEDGER_SCHEMA, read_ledger, tag_side
from ledgermatch.streaming.reconcile_stream import CHECKPOINT, file_stream

DELIVERED = -1
UPDATE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("delivered_on", T.DateType()), *LEDGER_SCHEMA.fields]
)
ROW = ["side", *LEDGER_NAMES]


@dataclass
class CorrectedResults:
    """Standing results of two delivered ledgers and all corrections since.

    ``ledgers`` holds the rows of both as delivered, told apart by ``side``.
    """

    ledgers: DataFrame
    out_dir: str
    as_of: str | _dt.date | None = None
    rules: R.MatchRules = R.MatchRules()

    def _path(self, table: str, batch: int | None = None) -> str:
        path = f"{self.out_dir.rstrip('/')}/log/{table}"
        return path if batch is None else f"{path}/batch={batch}"

    def _write(self, df: DataFrame, table: str, batch: int) -> DataFrame:
        io.write_table(df, self._path(table, batch))
        return df.sparkSession.read.schema(df.schema).parquet(self._path(table, batch))

    def _log(self, table: str, before: int | None) -> DataFrame:
        """A table's rows of all batches, or of those before one, with their ``batch``."""
        rows = self.ledgers.sparkSession.read.parquet(self._path(table))
        return rows if before is None else rows.where(F.col("batch") < before)

    def standing(self, table: str, before: int | None = None) -> DataFrame:
        """Rows of ``matches``, ``exceptions`` or ``leftovers`` that no later batch has touched."""
        rows, last = self._log(table, before), self._log("touched", before)
        last = last.groupBy(*(F.col(c).alias(f"_{c}") for c in RECORD)).agg(F.max("batch").alias("_last"))
        if table == "leftovers":
            side, record = F.col("side"), F.col("record_id")
        else:
            side = F.when(F.col("switch_record_id").isNotNull(), R.SWITCH).otherwise(R.BANK)
            record = F.coalesce("switch_record_id", "bank_record_id")
        joined = rows.join(last, (side == F.col("_side")) & (record == F.col("_record_id")), "left")
        return joined.where(F.col("_last").isNull() | (F.col("_last") <= F.col("batch"))).select(
            *(c for c in rows.columns if c != "batch")
        )

    def _reconcile(self, rows: DataFrame, batch: int) -> None:
        sides = (rows.where(F.col("side") == side).select(*LEDGER_NAMES) for side in (R.SWITCH, R.BANK))
        run: Reconciliation = reconcile(*sides, self.as_of, self.rules).stage(self._path("stage", batch))
        switch, bank = run.exact_residuals
        self._write(tag_side(switch, R.SWITCH).unionByName(tag_side(bank, R.BANK)), "leftovers", batch)
        self._write(run.matches, io.MATCHES, batch)
        self._write(run.exceptions, io.EXCEPTIONS, batch)

    def start(self) -> None:
        """Reconcile the delivered ledgers, unless an earlier run did."""
        if path_exists(self.ledgers.sparkSession, self._path("touched", DELIVERED) + "/_SUCCESS"):
            return
        self._write(self.ledgers.select(*ROW).limit(0), "versions", DELIVERED)
        self._reconcile(self.ledgers, DELIVERED)
        # Written last, as it marks the others complete. Nothing was there to be touched.
        self._write(self.ledgers.select(*RECORD).limit(0), "touched", DELIVERED)

    def apply(self, versions: DataFrame, batch: int) -> None:
        """Take in the last versions of some records and renew the results they can affect."""
        new = self._write(versions.select(*ROW), "versions", batch)
        earlier = self._log("versions", batch)
        every = self.ledgers.select(*ROW, F.lit(DELIVERED - 1).alias("batch")).unionByName(earlier.select(*ROW, "batch"))
        every = every.unionByName(new.withColumn("batch", F.lit(batch)))
        touched = self._write(touched_rows(every, new).withColumnRenamed("batch", "version"), "rows", batch)
        # A record's last version may have left the touched references, so look it up in the whole log.
        corrected = earlier.select(*RECORD, "batch").unionByName(new.select(*RECORD, F.lit(batch).alias("batch")))
        corrected = corrected.groupBy(*RECORD).agg(F.max("batch").alias("last"))
        current = touched.join(corrected, list(RECORD), "left").where(
            F.col("last").isNull() | (F.col("version") == F.col("last"))
        )
        rows = current.select(*ROW).unionByName(drawn_in(self.standing("leftovers", batch), touched, self.rules).select(*ROW))
        rows = self._write(rows, "slice", batch)
        self._reconcile(rows, batch)
        self._write(rows.select(*RECORD).distinct(), "touched", batch)

    def publish(self) -> tuple[DataFrame, DataFrame]:
        """Write the standing matches and exceptions, replacing those of the last time."""
        io.sink_results(self.standing(io.MATCHES), self.standing(io.EXCEPTIONS), self.out_dir)
        return io.read_results(self.ledgers.sparkSession, self.out_dir)


def last_versions(updates: DataFrame) -> DataFrame:
    """The last version of each record of a stream: latest ``delivered_on``, then highest ``delivery_id``."""
    version = F.struct("delivered_on", "delivery_id", *(c for c in LEDGER_NAMES if c != "record_id"))
    return updates.groupBy(*RECORD).agg(F.max(version).alias("version")).select(*RECORD, "version.*")


def stream_corrections(
    spark: SparkSession,
    ledger_paths: tuple[str, str],
    update_paths: tuple[str, str],
    out_dir: str,
    max_files_per_trigger: int | None = None,
    as_of: str | _dt.date | None = None,
    rules: R.MatchRules = R.MatchRules(),
) -> tuple[DataFrame, DataFrame]:
    """Process all update files there are, then publish and return matches and exceptions.

    Paths are those of the switch side, then of the bank side. Calling again with the
    same ``out_dir``, after a stop or when new files have come, goes on from there.
    The result equals a reconciliation of both ledgers with all corrections merged in.
    """
    sides = (R.SWITCH, R.BANK)
    switch, bank = (tag_side(read_ledger(spark, path), side) for side, path in zip(sides, ledger_paths))
    results = CorrectedResults(switch.unionByName(bank), out_dir, as_of, rules)
    results.start()
    switch, bank = (
        tag_side(file_stream(spark, path, UPDATE_SCHEMA, max_files_per_trigger), side)
        for side, path in zip(sides, update_paths)
    )
    query = (
        last_versions(switch.unionByName(bank))
        .writeStream.outputMode("update")
        .foreachBatch(results.apply)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return results.publish()
