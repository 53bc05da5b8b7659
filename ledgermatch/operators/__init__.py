"""DataFrame-to-DataFrame operators, one per stage of the reconciliation.

Each function takes and returns Spark DataFrames and only builds a logical
plan; nothing here triggers a job.
"""
