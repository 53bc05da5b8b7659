"""Trying out the matching rules: other fuzzy rules on the same ledgers, other defect rates.

All trials of a comparison run in one plan. Rows carry the trial they belong to,
so what the trials share is read and matched once.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.operators import classify, fuzzy, inject, scoring
from ledgermatch.plans.reconcile import Reconciliation, reconcile

RULE_COLUMNS = ("prefix_length", "date_band_days")
RATE = ("rate_per_mille",)


def compare_fuzzy_rules(
    run: Reconciliation, manifest: DataFrame, prefix_lengths: Sequence[int], date_bands: Sequence[int]
) -> DataFrame:
    """Recall and precision per class under every pair of a prefix length and a date band.

    Only the fuzzy pass depends on these two. So the rows it works on, which are
    those that exact matching of ``run`` left over, are repeated for each pair, and
    what the exact passes found counts for all of them. One row per pair of rules
    and class found in ``manifest`` or in the detections under these rules.
    """
    trials = F.explode(
        F.array(
            *(
                F.struct(*(F.lit(v).alias(c) for v, c in zip(pair, RULE_COLUMNS)))
                for pair in itertools.product(prefix_lengths, date_bands)
            )
        )
    )

    def in_each_trial(df: DataFrame) -> DataFrame:
        return df.select(trials.alias("_trial"), *df.columns).select("_trial.*", *df.columns)

    switch, bank = (in_each_trial(side) for side in run.exact_residuals)
    rules = R.MatchRules(*(F.col(c) for c in RULE_COLUMNS))
    found = fuzzy.resolve(switch, bank, rules, RULE_COLUMNS)
    left = classify.missing_exceptions(*fuzzy.fuzzy_residuals(found), RULE_COLUMNS)
    exact = in_each_trial(classify.exceptions_union(run.duplicate_exceptions, run.exact_exceptions))
    exceptions = classify.exceptions_union(exact, fuzzy.fuzzy_ambiguous(found), left, by=RULE_COLUMNS)
    detected = scoring.detected_defects(
        fuzzy.fuzzy_matches(found), exceptions.withColumnRenamed("exception_class", "detected_class"), RULE_COLUMNS
    )
    expected = in_each_trial(scoring.expected_defects(manifest))
    return scoring.class_precision_recall(scoring.class_confusion(expected, detected, RULE_COLUMNS), RULE_COLUMNS)


def damaged_views(clean: DataFrame, rates_per_mille: Sequence[int], seed: int) -> tuple[DataFrame, DataFrame]:
    """The trusted ledger with its defect classes at each rate, and its damaged views.

    Each class gets the same share of rows. Transactions are ranked once, so those
    damaged at a low rate are damaged at all higher ones too.
    """
    count = clean.count()
    quotas = {rate: inject.defect_quotas(count, {c: rate / 1000 for c in R.DEFECT_CLASSES}) for rate in rates_per_mille}
    ranked = inject.rank_for_defects(
        clean.select(*inject.CLEAN_COLUMNS), max((sum(q.values()) for q in quotas.values()), default=0), seed
    )
    trials = F.array(
        *(F.struct(F.lit(r).alias(RATE[0]), inject.class_at_rank(q).alias("defect_class")) for r, q in quotas.items())
    )
    assigned = ranked.withColumn("_trial", F.explode(trials)).select("_trial.*", *inject.CLEAN_COLUMNS)
    return assigned, inject.inject_all(inject.split_views(assigned, RATE), seed, RATE)


def score_defect_rates(clean: DataFrame, rates_per_mille: Sequence[int], seed: int, stage_dir: str) -> DataFrame:
    """How well defects are found when each class makes up so many per mille of a trusted ledger.

    The ledger is damaged, reconciled and scored at every rate. One row per rate and
    class, the seven defect classes and AMBIGUOUS, also where nothing was expected or
    found. What is read several times is staged under ``stage_dir``.
    """
    assigned, views = damaged_views(clean, rates_per_mille, seed)
    sides = (views.where(F.col("side") == side).drop("side", "defect_class") for side in (R.SWITCH, R.BANK))
    run = reconcile(*sides, by=RATE).stage(stage_dir)
    expected = scoring.expected_defects(assigned.where("defect_class is not null"), RATE)
    confusion = scoring.class_confusion(expected, scoring.detected_defects(run.matches, run.exceptions, RATE), RATE)
    rows = list(itertools.product(rates_per_mille, (*R.DEFECT_CLASSES, R.AMBIGUOUS)))
    every = clean.sparkSession.createDataFrame(rows, "rate_per_mille int, defect_class string")
    confusion = every.join(confusion, [*RATE, "defect_class"], "left").fillna(0)
    return scoring.class_precision_recall(confusion, RATE)
