"""Reconcile continuously while switch records arrive as files.

The switch ledger is read with Structured Streaming as a stream of appended
Parquet files; the bank settlement file is a static table. Matching is not
monotone (a later copy of a reference turns an earlier match into a
DUPLICATE; a later row can make a fuzzy candidate ambiguous), so each
micro-batch is handled in ``foreachBatch`` in two idempotent steps:

1. the batch's rows are staged under ``staged_switch/batch=<id>``, replacing
   whatever an interrupted attempt at the same batch left there;
2. the reconciliation of all staged rows against the bank table is written
   to ``matches`` and ``exceptions``, replacing the previous result.

The stream's checkpoint records which files were consumed, so a restart
after a stop neither loses nor repeats a batch, and after the last batch the
outputs equal the batch reconciliation of the whole ledger.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgermatch import rules as R
from ledgermatch.plans.reconcile import reconcile
from ledgermatch.session import path_exists
from ledgermatch.sources import results as io
from ledgermatch.sources.ledgers import LEDGER_NAMES, LEDGER_SCHEMA, normalize, read_ledger

STAGED = "staged_switch"
CHECKPOINT = "_stream_checkpoint"


class StreamingReconciler:
    """The ``foreachBatch`` handler of a streaming reconciliation."""

    def __init__(
        self,
        bank_path: str,
        out_dir: str,
        as_of: str | _dt.date | None = None,
        rules: R.MatchRules = R.MatchRules(),
    ) -> None:
        self.bank_path = bank_path
        self.out_dir = out_dir.rstrip("/")
        self.as_of = as_of
        self.rules = rules

    @property
    def staged_path(self) -> str:
        return f"{self.out_dir}/{STAGED}"

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*LEDGER_NAMES).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.staged_path}/batch={batch_id}"
        )

    def staged_switch(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.staged_path):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        return normalize(spark.read.schema(LEDGER_SCHEMA).parquet(self.staged_path))

    def refresh(self, spark: SparkSession) -> None:
        """Reconcile everything staged so far and replace both outputs."""
        run = reconcile(self.staged_switch(spark), read_ledger(spark, self.bank_path), self.as_of, self.rules)
        run = run.stage(io.output_path(self.out_dir, io.STAGE))
        io.sink_results(run.matches, run.exceptions, self.out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.stage(batch, batch_id)
        self.refresh(batch.sparkSession)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet files of a folder, or a single one, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark watches plain paths only if they are folders; a pattern may name a file too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def streaming_reconcile(
    spark: SparkSession,
    switch_path: str,
    bank_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    as_of: str | _dt.date | None = None,
    rules: R.MatchRules = R.MatchRules(),
) -> tuple[DataFrame, DataFrame]:
    """Process every switch file present in ``switch_path``, a folder or a single
    file, as a stream, then return the matches and exceptions.

    Progress is kept in ``<out_dir>/_stream_checkpoint``: calling again with
    the same ``out_dir`` after a stop, or after new files landed, resumes
    where the previous run ended.
    """
    handler = StreamingReconciler(bank_path, out_dir, as_of, rules)
    query = (
        file_stream(spark, switch_path, LEDGER_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{handler.out_dir}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, io.output_path(handler.out_dir, io.EXCEPTIONS)):
        # No file has come yet: every bank record is open.
        handler.refresh(spark)
    return io.read_results(spark, handler.out_dir)
