"""Partners for records that stayed open because their reference was damaged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAME = "SAME"
CUT = "CUT"
# Characters that a cut reference lacks at its end.
CUT_LENGTH = 4


def clean_reference(utr: Column) -> Column:
    """A reference in upper case without blanks around it; NULL if nothing is left."""
    return F.nullif(F.upper(F.btrim(utr, F.lit(" "))), F.lit(""))


def repair_suggestions(switch: DataFrame, bank: DataFrame) -> DataFrame:
    """Pairs of open records whose references agree once damage is undone.

    ``evidence`` is SAME if the clean references are equal, and CUT if the bank's is
    the switch's without its last four characters. Amounts, dates and names need
    not agree; the differences are bank minus switch, NULL if either is. ``sole`` marks
    a pair whose two records are in no other one.

    Each switch row has two keys and each bank row one, so this is a join on equal
    keys, whose large groups adaptive execution splits. How many pairs a record is in
    follows from how many rows have its keys, so pairs are never grouped by record.
    """
    reference = clean_reference(F.col("utr"))
    values = ["record_id", "amount_minor", "settlement_date"]
    s = switch.select(reference.alias("reference"), *values).where("reference is not null")
    b = bank.select(reference.alias("key"), *(F.col(c).alias(f"b_{c}") for c in values)).where("key is not null")
    cut = F.left("reference", F.greatest(F.length("reference") - CUT_LENGTH, F.lit(0)))
    keys = F.map_from_arrays(F.array(F.lit(SAME), F.lit(CUT)), F.array("reference", cut))
    s = s.select(*values, "reference", F.explode(keys).alias("evidence", "key")).where("key <> ''")

    # Rows of either side per key: a bank row meets all switch rows with its key, and a
    # switch row all bank rows with either of its keys.
    sizes = (
        s.select("key", F.lit(1).alias("s"), F.lit(0).alias("b"))
        .unionByName(b.select("key", F.lit(0).alias("s"), F.lit(1).alias("b")))
        .groupBy("key")
        .agg(F.sum("s").alias("switch_rows"), F.sum("b").alias("bank_rows"))
        .where("switch_rows > 0 and bank_rows > 0")
    )
    partners = s.join(sizes, "key").groupBy("record_id").agg(F.sum("bank_rows").alias("partners"))
    pairs = s.join(sizes.select("key", "switch_rows"), "key").join(b, "key").join(partners, "record_id")
    return pairs.select(
        F.col("record_id").alias("switch_record_id"),
        F.col("b_record_id").alias("bank_record_id"),
        "evidence",
        (F.col("b_amount_minor") - F.col("amount_minor")).alias("amount_difference"),
        F.datediff("b_settlement_date", "settlement_date").alias("day_difference"),
        ((F.col("partners") == 1) & (F.col("switch_rows") == 1)).alias("sole"),
    )
