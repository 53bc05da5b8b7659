"""ledgermatch: reconcile two ledgers of the same payments on Spark.

Public entry points:

* :func:`ledgermatch.plans.reconcile.reconcile` - build all stages of a run
* :func:`ledgermatch.plans.run.run_reconcile` - read, reconcile, write outputs
"""

__version__ = "0.1.0"
