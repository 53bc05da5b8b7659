"""One-to-one suggestions for records whose fuzzy candidates are contested.

Records that share amount and counterparty prefix can pair if their settlement
dates are close enough. Within a day they are alike, so how many pairs each two
days share is worked out on the days' counts alone; records then take these
places by number. The work per amount and prefix grows with the days, not with
the records, and no list of candidates is formed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch import rules as R
from ledgermatch.functions.expressions import counterparty_prefix
from ledgermatch.operators.fuzzy import FuzzyResolution, contested
from ledgermatch.operators.running import running_total

GROUP = ["amount_minor", "cp_prefix"]


def shared_days(switch: dict[int, int], bank: dict[int, int], band: int) -> dict[tuple[int, int], int]:
    """How many records of each switch day to pair with each bank day.

    Takes the records per day of either side. As many as possible are paired, and
    of all ways to do so the days between partners add up to the least. Pairs
    within a day come first; then each step adds pairs along the cheapest chain of
    days that leads from spare switch records to spare bank records.
    """
    pairs = {(day, day): min(n, bank[day]) for day, n in switch.items() if day in bank}
    spare_switch = {day: n - pairs.get((day, day), 0) for day, n in switch.items()}
    spare_bank = {day: n - pairs.get((day, day), 0) for day, n in bank.items()}
    offsets = range(-band, band + 1)
    while True:
        # Cheapest chain to each (side, day), with the one before it.
        cost = {(0, day): 0 for day, n in sorted(spare_switch.items()) if n}
        came: dict[tuple[int, int], tuple[int, int]] = {}
        waiting = deque(cost)
        while waiting:
            node = waiting.popleft()
            side, day = node
            for other in (day + x for x in offsets):
                if side == 0 and other in bank:
                    step = abs(other - day)
                elif side == 1 and pairs.get((other, day)):
                    step = -abs(other - day)
                else:
                    continue
                if cost[node] + step < cost.get((1 - side, other), 1 << 60):
                    cost[1 - side, other] = cost[node] + step
                    came[1 - side, other] = node
                    waiting.append((1 - side, other))
        ends = [(c, day) for (side, day), c in cost.items() if side == 1 and spare_bank[day]]
        if not ends:
            return {days: n for days, n in pairs.items() if n}
        end = min(ends)[1]
        chain = [(1, end)]
        while chain[-1] in came:
            chain.append(came[chain[-1]])
        start = chain[-1][1]
        steps = [(a[1], b[1], 1) if a[0] == 0 else (b[1], a[1], -1) for b, a in zip(chain, chain[1:])]
        n = min(spare_switch[start], spare_bank[end], *(pairs[s, b] for s, b, sign in steps if sign < 0))
        for s, b, sign in steps:
            pairs[s, b] = pairs.get((s, b), 0) + sign * n
        spare_switch[start] -= n
        spare_bank[end] -= n


def _shares(band: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per two days that share pairs, with the first place they take on either day."""
        for batch in batches:
            rows = []
            for amount, prefix, days in zip(batch["amount_minor"], batch["cp_prefix"], batch["days"]):
                days = [tuple(map(int, d)) for d in days]
                found = shared_days({d: s for d, s, _ in days if s}, {d: b for d, _, b in days if b}, band)
                switch_from: dict[int, int] = {}
                bank_from: dict[int, int] = {}
                for (s, b), n in sorted(found.items()):
                    rows.append((amount, prefix, s, b, switch_from.get(s, 0), bank_from.get(b, 0), n))
                    switch_from[s] = switch_from.get(s, 0) + n
                    bank_from[b] = bank_from.get(b, 0) + n
            yield pd.DataFrame(rows, columns=[*GROUP, "switch_day", "bank_day", "switch_from", "bank_from", "n"])

    return run


def suggest_pairs(res: FuzzyResolution, rules: R.MatchRules = R.MatchRules()) -> DataFrame:
    """A partner for as many AMBIGUOUS switch records as possible, each bank record at most once.

    Every such record has a row: switch_record_id, amount_minor, counterparty_prefix,
    and bank_record_id and date_distance, which are NULL if none is left for it. Of
    all ways to suggest that many, the distances add up to the least. Bank records
    that the fuzzy pass matched are no candidates of these records.
    """

    columns = [
        "record_id", "amount_minor", counterparty_prefix("counterparty", rules.prefix_length).alias("cp_prefix"),
        F.unix_date("settlement_date").cast("bigint").alias("day"), F.lit(1).cast("bigint").alias("one"),
    ]
    switch, bank = contested(res).select(*columns), res.bank.where("candidate_count > 0").select(*columns)
    days = (
        switch.withColumn("bank", F.lit(0)).unionByName(bank.withColumn("bank", F.lit(1)))
        .groupBy(*GROUP, "day").agg(F.sum(1 - F.col("bank")).alias("s"), F.sum("bank").alias("b"))
        .groupBy(*GROUP).agg(F.collect_list(F.array("day", "s", "b")).alias("days"), F.sum("s").alias("s"))
        .where("s > 0").drop("s")
    )
    shares = days.mapInPandas(
        _shares(rules.date_band_days),
        "amount_minor long, cp_prefix string, switch_day long, bank_day long, switch_from long, bank_from long, n long",
    )
    numbered = running_total(bank, "one", [*GROUP, "day"], "record_id").withColumnRenamed("day", "bank_day")
    taken = numbered.join(shares, [*GROUP, "bank_day"]).where("_before >= bank_from and _before < bank_from + n").select(
        *GROUP, F.col("switch_day").alias("day"), (F.col("switch_from") + F.col("_before") - F.col("bank_from")).alias("_before"),
        F.col("record_id").alias("bank_record_id"), F.abs(F.col("switch_day") - F.col("bank_day")).alias("date_distance"),
    )
    places = running_total(switch, "one", [*GROUP, "day"], "record_id")
    return places.join(taken, [*GROUP, "day", "_before"], "left").select(
        F.col("record_id").alias("switch_record_id"), "amount_minor", F.col("cp_prefix").alias("counterparty_prefix"),
        "bank_record_id", "date_distance",
    )
