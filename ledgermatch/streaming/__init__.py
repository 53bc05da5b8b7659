"""Continuous and day-by-day reconciliation on top of the batch plan."""

from ledgermatch.streaming.corrections import CorrectedResults, stream_corrections
from ledgermatch.streaming.daily import DailyReconciler
from ledgermatch.streaming.reconcile_stream import StreamingReconciler, streaming_reconcile

__all__ = ["CorrectedResults", "DailyReconciler", "StreamingReconciler", "stream_corrections", "streaming_reconcile"]
