"""Operational reports over a reconciliation run.

Each report reads the stages of a :class:`Reconciliation` (and, where a
report needs a ledger attribute that the outputs do not carry, the ledger
itself). Reports are built so that every input is scanned once and joined
only on keys that are unique on at least one side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import counterparty_prefix, day_distance, seeded_hash
from ledgermatch.operators.components import components
from ledgermatch.operators.fuzzy import sole_pairs
from ledgermatch.operators.keyed import MATCH_KEY, PAIR_KINDS, of_kind
from ledgermatch.operators.running import running_total
from ledgermatch.plans.reconcile import Reconciliation

MATCHED = "MATCHED"
UNREPORTED = "UNREPORTED"


def exception_backlog_summary(exceptions: DataFrame) -> DataFrame:
    """Rows of the exception queue per (class, severity, age bucket)."""
    return exceptions.groupBy("exception_class", "severity", "aging_bucket").agg(
        F.count(F.lit(1)).alias("exception_rows")
    )


def daily_match_rate(switch: DataFrame, matches: DataFrame) -> DataFrame:
    """Per switch settlement day: all switch rows, matched rows and their share.

    A matched switch record occurs exactly once in its ledger (a record with
    re-delivered copies has a repeated reference and is never matched), so
    matched rows per day are counted from the matches themselves; the two
    daily aggregates are joined null-safely, a NULL day forming one group.
    """
    rows = switch.groupBy("settlement_date").agg(F.count(F.lit(1)).alias("switch_rows"))
    matched = matches.groupBy(F.col("switch_settlement_date").alias("day")).agg(
        F.count(F.lit(1)).alias("matched_rows")
    )
    j = rows.join(matched, rows["settlement_date"].eqNullSafe(matched["day"]), "left")
    m = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint")
    return j.select(
        "settlement_date",
        F.col("switch_rows").cast("bigint").alias("switch_rows"),
        m.alias("matched_rows"),
        (m.cast("double") / F.col("switch_rows").cast("double")).alias("match_rate"),
    )


def missing_value_by_currency(run: Reconciliation) -> DataFrame:
    """Unreconciled money: missing exceptions per class and currency as stored.

    The missing exceptions are exactly the rows left after the fuzzy pass,
    which still carry their currency and amount, so no join back to the
    ledgers is needed.
    """
    s, b = run.fuzzy_residuals
    tagged = s.select(F.lit(R.MISSING_IN_BANK).alias("exception_class"), "currency", "amount_minor").unionByName(
        b.select(F.lit(R.MISSING_IN_SWITCH).alias("exception_class"), "currency", "amount_minor")
    )
    return tagged.groupBy("exception_class", "currency").agg(
        F.count(F.lit(1)).alias("exception_rows"), F.sum("amount_minor").cast("bigint").alias("amount_minor_total")
    )


def currency_disagreeing_matches(run: Reconciliation) -> DataFrame:
    """Matches whose two sides record different (non-NULL) currencies.

    Currencies travel with the pipeline (the keyed comparison keeps both
    sides' values, the fuzzy pass keeps the chosen bank record's), so this
    needs no join back to the ledgers.
    """
    k = run.keyed
    exact = of_kind(k, MATCH_KEY).select(
        F.col("s_record_id").alias("switch_record_id"),
        F.col("b_record_id").alias("bank_record_id"),
        F.col("s_currency").alias("switch_currency"),
        F.col("b_currency").alias("bank_currency"),
        F.col("s_amount_minor").alias("amount_minor"),
        F.lit(R.EXACT_REASON).alias("match_reason"),
    )
    f = run.fuzzy.switch
    fuzzy = f.where((F.col("candidate_count") == 1) & (F.col("top.candidate_count") == 1)).select(
        F.col("record_id").alias("switch_record_id"),
        F.col("top.record_id").alias("bank_record_id"),
        F.col("currency").alias("switch_currency"),
        F.col("top.currency").alias("bank_currency"),
        "amount_minor",
        F.lit(R.FUZZY_REASON).alias("match_reason"),
    )
    both = exact.unionByName(fuzzy)
    return both.where(F.col("switch_currency") != F.col("bank_currency"))


def settlement_lag_histogram(exact_pairs: DataFrame) -> DataFrame:
    """Pairs per bank-minus-switch settlement day difference (NULL one group)."""
    lag = day_distance("bank_settlement_date", "switch_settlement_date")
    return exact_pairs.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("pairs"))


def _named(matches: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(side, record_id, kind, cls) for every record an output names; kind 'm' or 'e'."""
    parts = [
        output.select(*by, F.lit(side).alias("side"), F.col(record).alias("record_id"), F.lit(kind).alias("kind"), cls.alias("cls"))
        for output, kind, cls in ((matches, "m", F.lit(None).cast("string")), (exceptions, "e", F.col("exception_class")))
        for side, record in ((R.SWITCH, "switch_record_id"), (R.BANK, "bank_record_id"))
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("record_id").isNotNull())


def match_integrity_check(matches: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Records used twice: switch/bank ids in several matches, and records both
    matched and named on the same side in an exception. All zero on a sound run."""
    per_record = _named(matches, exceptions).groupBy("side", "record_id").agg(
        F.count(F.when(F.col("kind") == "m", F.lit(1))).alias("m"),
        F.count(F.when(F.col("kind") == "e", F.lit(1))).alias("e"),
    )
    return per_record.agg(
        F.count(F.when((F.col("side") == R.SWITCH) & (F.col("m") > 1), F.lit(1))).alias("switch_multi_matched"),
        F.count(F.when((F.col("side") == R.BANK) & (F.col("m") > 1), F.lit(1))).alias("bank_multi_matched"),
        F.count(F.when((F.col("m") > 0) & (F.col("e") > 0), F.lit(1))).alias("matched_and_excepted"),
    )


def record_outcomes(
    switch: DataFrame, bank: DataFrame, matches: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """One row per distinct (side, record_id) of both ledgers with its outcome:
    MATCHED, the class of the exception naming it, or UNREPORTED.

    Ledger ids and named ids are stacked and grouped once, so each record's
    verdict is an aggregate (lowest priority wins) rather than a join.
    """
    ids = switch.select(*by, F.lit(R.SWITCH).alias("side"), "record_id").unionByName(
        bank.select(*by, F.lit(R.BANK).alias("side"), "record_id")
    ).select(*by, "side", "record_id", F.lit(2).alias("prio"), F.lit(UNREPORTED).alias("outcome"))
    named = _named(matches, exceptions, by).select(
        *by,
        "side",
        "record_id",
        F.when(F.col("kind") == "m", F.lit(0)).otherwise(F.lit(1)).alias("prio"),
        F.when(F.col("kind") == "m", F.lit(MATCHED)).otherwise(F.col("cls")).alias("outcome"),
    )
    best = ids.unionByName(named).groupBy(*by, "side", "record_id").agg(
        F.min(F.struct("prio", "outcome")).alias("best"),
        F.max(F.col("prio") == 2).alias("in_ledger"),
    )
    return best.where("in_ledger").select(*by, "side", "record_id", F.col("best.outcome").alias("outcome"))


def top_counterparties_by_exceptions(switch: DataFrame, exceptions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` switch counterparties named in the most exceptions.

    Each exception naming a switch record is attributed to that record's
    counterparty. Re-delivered copies share a record id and values, so the
    ledger is reduced to one counterparty per record id before the join.
    The ranking is a global top-k over one row per counterparty.
    """
    names = switch.groupBy("record_id").agg(F.min("counterparty").alias("counterparty"))
    named = exceptions.where(F.col("switch_record_id").isNotNull()).select(F.col("switch_record_id").alias("record_id"))
    per_cp = (
        named.join(names, "record_id", "inner")
        .where(F.col("counterparty").isNotNull())
        .groupBy("counterparty")
        .agg(F.count(F.lit(1)).alias("exception_rows"))
    )
    ranked = per_cp.orderBy(F.col("exception_rows").desc(), F.col("counterparty").asc()).limit(top)
    w = Window.orderBy(F.col("exception_rows").desc(), F.col("counterparty").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "counterparty", "exception_rows")


def match_value_by_reason(matches: DataFrame) -> DataFrame:
    """Matched rows and matched money per match reason and detected class:
    how much value the exact pass settled and how much the fuzzy rescue did."""
    return matches.groupBy("match_reason", "detected_class").agg(
        F.count(F.lit(1)).alias("match_rows"), F.sum("amount_minor").cast("bigint").alias("amount_minor_total")
    )


def exception_queue_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between the exception queues of two runs, for the hand-over.

    An exception is known by the record it names: its switch record, or its
    bank record if it has none. One row per such record, with its class in each
    queue: OPENED if only ``after`` names it, CLOSED if only ``before`` does,
    else STILL_OPEN, also under another class or partner.
    """

    def named(exceptions: DataFrame, run: str) -> DataFrame:
        side = F.when(F.col("switch_record_id").isNotNull(), R.SWITCH).otherwise(R.BANK)
        return exceptions.select(
            side.alias("record_side"),
            F.coalesce("switch_record_id", "bank_record_id").alias("record_id"),
            *(F.when(F.lit(run == r), F.col("exception_class")).alias(f"class_{r}") for r in ("before", "after")),
        )

    both = named(before, "before").unionByName(named(after, "after")).groupBy("record_side", "record_id").agg(
        F.min("class_before").alias("class_before"), F.min("class_after").alias("class_after")
    )
    change = (
        F.when(F.col("class_before").isNull(), "OPENED").when(F.col("class_after").isNull(), "CLOSED").otherwise("STILL_OPEN")
    )
    return both.select("record_side", "record_id", change.alias("change"), "class_before", "class_after")


def ledger_balance_bridge(switch: DataFrame, bank: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What each outcome adds to the gap between the two ledgers' totals, per currency.

    ``outcomes`` is :func:`record_outcomes` of the ledgers. Every ledger row
    counts, repeated ones too; a NULL amount counts as 0. Currencies are taken
    as stored and never converted.
    """
    rows = switch.select(F.lit(R.SWITCH).alias("side"), "record_id", "currency", "amount_minor").unionByName(
        bank.select(F.lit(R.BANK).alias("side"), "record_id", "currency", "amount_minor")
    )

    def of(side: str, value: Column) -> Column:
        return F.sum(F.when(F.col("side") == side, value).otherwise(0)).cast("bigint")

    amount = F.coalesce("amount_minor", F.lit(0))
    return (
        rows.join(outcomes, ["side", "record_id"])
        .groupBy("currency", "outcome")
        .agg(
            of(R.SWITCH, F.lit(1)).alias("switch_rows"),
            of(R.SWITCH, amount).alias("switch_amount_minor"),
            of(R.BANK, F.lit(1)).alias("bank_rows"),
            of(R.BANK, amount).alias("bank_amount_minor"),
        )
        .withColumn("difference_minor", F.col("bank_amount_minor") - F.col("switch_amount_minor"))
    )


def counterparty_residual_profile(run: Reconciliation) -> DataFrame:
    """How the fuzzy pass fares per counterparty prefix, to tune its rules.

    Counts the leftover rows of each side, the candidate pairs, the switch rows
    that have any and the pairs accepted. Every leftover row already knows how
    many candidates it has, so no pairs are formed.
    """
    switch, has = F.col("side") == R.SWITCH, F.col("candidate_count")
    accepted = switch & (has == 1) & (F.col("top.candidate_count") == 1)
    return (
        run.fuzzy.records.groupBy(counterparty_prefix("counterparty", run.rules.prefix_length).alias("counterparty_prefix"))
        .agg(
            F.count_if(switch).alias("switch_rows"),
            F.count_if(~switch).alias("bank_rows"),
            F.sum(F.when(switch, has).otherwise(0)).alias("candidate_pairs"),
            F.count_if(switch & (has > 0)).alias("switch_rows_with_candidates"),
            F.count_if(accepted).alias("matched_pairs"),
        )
        .withColumn(
            "resolved_share",
            F.when(F.col("switch_rows") == 0, 0.0).otherwise(F.col("matched_pairs") / F.col("switch_rows")),
        )
    )


def amount_mismatch_causes(exact_pairs: DataFrame) -> DataFrame:
    """What explains each pair whose amounts differ: a wrong minor unit, rounding or a charge.

    A charge takes the same sum from many payments, so the bank's amount is lower by a
    difference that other mismatches have too. Differences are counted in a grouped
    aggregate, as one common charge may hold most rows.
    """
    s, b = F.col("switch_amount_minor"), F.col("bank_amount_minor")
    pairs = exact_pairs.where(s != b).withColumn("difference_minor", b - s)
    alike = pairs.groupBy("difference_minor").agg(F.count(F.lit(1)).alias("same_difference"))
    hundredfold = lambda x, y: y.cast("decimal(20,0)") * 100 == x
    cause = (
        F.when(hundredfold(s, b) | hundredfold(b, s), "MINOR_UNIT")
        .when(F.abs("difference_minor") == 1, "ROUNDING")
        .when((b < s) & (F.col("same_difference") > 1), "CHARGE")
        .otherwise("UNEXPLAINED")
    )
    return pairs.join(alike, "difference_minor").select(
        "switch_record_id", "bank_record_id", "difference_minor", "same_difference", cause.alias("cause")
    )


# Ranks of the percentiles below are off by at most one in this many.
PERCENTILE_ACCURACY = 2000


def settlement_lag_percentiles(keyed: DataFrame) -> DataFrame:
    """Hours that each counterparty's payments wait for the bank, in typical and in slow cases.

    A payment waits from the switch's time to the end of the bank's settlement day.
    Percentiles come from sketches that tasks build and merge, so a counterparty with
    most payments is no trouble. Pairs without the values needed are left out.
    """
    settled = F.date_add("b_settlement_date", 1).cast("timestamp_ntz")
    wait = F.timestamp_diff("MICROSECOND", F.col("s_txn_time"), settled) / 3.6e9
    percentiles = F.percentile_approx("wait", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    found = (
        of_kind(keyed, *PAIR_KINDS)
        .select(F.col("s_counterparty").alias("counterparty"), wait.alias("wait"))
        .dropna()
        .groupBy("counterparty")
        .agg(F.count(F.lit(1)).alias("payments"), percentiles.alias("p"))
    )
    return found.select("counterparty", "payments", *(F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))))


def match_rate_breaks(switch: DataFrame, matches: DataFrame) -> DataFrame:
    """The day on which each counterparty's match rate changed most, and how clearly.

    Every day but the first splits a counterparty's rows into those before and those from
    it on. Its score is twice the gain in log-likelihood of two match rates over one. The
    best day is the earliest within 0.000001 of the highest score. Counterparties with a
    single day, or with all or none of their rows matched, are left out.
    """
    day = F.col("settlement_date")
    rows = switch.select("counterparty", day, F.lit(1).alias("n"), F.lit(0).alias("m")).unionByName(
        matches.select("counterparty", F.col("switch_settlement_date").alias("settlement_date"), F.lit(0).alias("n"), F.lit(1).alias("m"))
    )
    # From here on there is one row per counterparty and day.
    days = rows.dropna().groupBy("counterparty", "settlement_date").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    whole = Window.partitionBy("counterparty")
    before = whole.orderBy("settlement_date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "counterparty", "settlement_date", *(F.sum(c).over(w).alias(c + at) for c in "nm" for w, at in ((before, "0"), (whole, "_all")))
    ).withColumns({"n1": F.col("n_all") - F.col("n0"), "m1": F.col("m_all") - F.col("m0")})

    def fit(part: str) -> Column:
        n, m = F.col(f"n{part}"), F.col(f"m{part}")
        return sum(F.when(k > 0, k * F.ln(k / n)).otherwise(0.0) for k in (m, n - m))

    scored = split.where("n0 > 0 and m_all > 0 and m_all < n_all").withColumn("score", 2 * (fit("0") + fit("1") - fit("_all")))
    near_best = scored.withColumn("_best", F.max("score").over(whole)).where(F.col("score") >= F.col("_best") - 1e-6)
    first = near_best.groupBy("counterparty").agg(F.min(F.struct("settlement_date", "n0", "m0", "n1", "m1", "score")).alias("x"))
    return first.select(
        "counterparty",
        F.col("x.settlement_date").alias("break_date"),
        F.col("x.n0").alias("rows_before"),
        (F.col("x.m0") / F.col("x.n0")).alias("rate_before"),
        F.col("x.n1").alias("rows_from"),
        (F.col("x.m1") / F.col("x.n1")).alias("rate_from"),
        F.round("x.score", 6).alias("score"),
    )


def funds_in_transit(run: Reconciliation, until: str) -> DataFrame:
    """Payments per day and currency that the switch has settled but the bank has not.

    Late ones are open from the switch's settlement day to the day before the
    bank's, those missing in the bank from their day on. Days after ``until`` are
    left out, as are payments that lack a date they need. First each day's changes
    are added up; what follows grows with the days, not with the payments.
    """
    settled, opened = F.lower("status") == "settled", F.col("opened").isNotNull()
    pairs = of_kind(run.keyed, *PAIR_KINDS).select(
        F.col("s_status").alias("status"), F.col("s_currency").alias("currency"), F.col("s_amount_minor").alias("minor"),
        F.col("s_settlement_date").alias("opened"), F.col("b_settlement_date").alias("closed"),
    )
    rescued = sole_pairs(run.fuzzy).select(
        "status", "currency", F.col("amount_minor").alias("minor"), F.col("settlement_date").alias("opened"),
        F.col("top.settlement_date").alias("closed"),
    )
    missing = run.fuzzy_residuals[0].select(
        "status", "currency", F.col("amount_minor").alias("minor"), F.col("settlement_date").alias("opened"),
        F.lit(None).cast("date").alias("closed"),
    )
    late = pairs.unionByName(rescued).where("closed > opened").withColumn("late", F.lit(1))
    minor = F.coalesce("minor", F.lit(0))
    open_and_close = F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("n"), minor.alias("minor")),
        F.struct(F.col("closed").alias("day"), F.lit(-1).alias("n"), (-minor).alias("minor")),
    )
    changes = (
        late.unionByName(missing.withColumn("late", F.lit(0))).where(settled & opened)
        .select("currency", "late", F.explode(open_and_close).alias("x"))
        .where(F.col("x.day") <= F.lit(until).cast("date"))
        .groupBy("currency", F.col("x.day").alias("day"))
        .agg(*[
            F.sum(F.when(F.col("late") == is_late, F.col(f"x.{field}")).otherwise(0)).alias(f"{name}_{unit}")
            for is_late, name in ((1, "late"), (0, "missing")) for field, unit in (("n", "rows"), ("minor", "minor"))
        ])
    )
    days = Window.partitionBy("currency").orderBy("day")
    totals = [F.sum(c).over(days).cast("bigint").alias(c) for c in ("late_rows", "late_minor", "missing_rows", "missing_minor")]
    last = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(until).cast("date")).alias("last")
    return (
        changes.select("currency", "day", last, *totals).where("late_rows + missing_rows > 0")
        .withColumn("day", F.explode(F.sequence("day", "last"))).select("day", "currency", "late_rows", "late_minor", "missing_rows", "missing_minor")
    )


def matched_rows(run: Reconciliation) -> DataFrame:
    """Both record ids, the switch row's currency and amount, and the reason of every match."""
    exact = of_kind(run.keyed, MATCH_KEY).select(
        F.col("s_record_id").alias("switch_record_id"), F.col("b_record_id").alias("bank_record_id"),
        F.col("s_currency").alias("currency"), F.col("s_amount_minor").alias("amount_minor"), F.lit(R.EXACT_REASON).alias("match_reason"),
    )
    return exact.unionByName(sole_pairs(run.fuzzy).select(
        F.col("record_id").alias("switch_record_id"), F.col("top.record_id").alias("bank_record_id"),
        "currency", "amount_minor", F.lit(R.FUZZY_REASON).alias("match_reason"),
    ))


def audit_sample(matches: DataFrame, hits: int, seed: int) -> DataFrame:
    """A random sample of matches for auditors, in which money decides how likely each is drawn.

    ``matches`` are those of :func:`matched_rows`. Per currency, the positive amounts
    are laid end to end in a random order, and ``hits`` marks are set at equal
    distances from a random start. A match is drawn once for each mark on it, so one
    as large as that distance is always in the sample.
    """
    money = matches.where("amount_minor > 0").withColumn("_amount", F.col("amount_minor").cast("decimal(20,0)"))
    laid = running_total(money, "_amount", ["currency"], "switch_record_id", seed)
    start = seeded_hash(seed, "start", F.coalesce("currency", F.lit(""))).cast("decimal(20,0)")
    marks = [f"cast(({hits} * {upto} + _start % _total) div _total as bigint)" for upto in ("(_before + _amount)", "_before")]
    return laid.withColumn("_start", start).withColumn("hits", F.expr(" - ".join(marks))).where("hits > 0").select(
        "switch_record_id", "bank_record_id", "currency", "amount_minor", "match_reason", "hits"
    )


def counterparty_directory(switch: DataFrame, bank: DataFrame, exact_pairs: DataFrame) -> DataFrame:
    """Every counterparty name of either ledger, with the first of all names of the same counterparty.

    The two names of an exact pair are one counterparty's, and so are all names
    that a chain of pairs connects. Names compare exactly; NULLs are left out.
    Also counts the rows of each ledger that have the name.
    """
    names = exact_pairs.select(F.col("switch_counterparty").alias("a"), F.col("bank_counterparty").alias("b"))
    counted = (
        switch.select("counterparty", F.lit(1).alias("s"), F.lit(0).alias("b"))
        .unionByName(bank.select("counterparty", F.lit(0).alias("s"), F.lit(1).alias("b")))
        .where("counterparty is not null").groupBy("counterparty")
        .agg(F.sum("s").alias("switch_rows"), F.sum("b").alias("bank_rows"))
    )
    return counted.join(components(names), F.col("counterparty") == F.col("node"), "left").select(
        "counterparty", F.coalesce("component", "counterparty").alias("directory_name"), "switch_rows", "bank_rows"
    )
