"""Repeatable random draws that take rows in the order of a hash until each group's quota is met.

Nothing is ranked: the hash value where a group's quota ends is found by adding up weights in
4,096 ranges, then in 4,096 parts of the one range where the quota ends, and at last for the
few values left there. A group of any size is added up by all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.ranking import group_key

#: A priority has this many bits; each step looks at the next few of them, the last one at all that are left.
PRIORITY_BITS, STEPS = 63, (51, 39, 0)


def priority(seed: int, *cols: str) -> Column:
    """A number from 0 to 2**63 - 1 that depends on the seed and the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def quota_cuts(rows: DataFrame, by: list[str], order: str, weight: Column, quotas: DataFrame, quota: str) -> DataFrame:
    """The largest ``order`` value drawn from each group: columns ``group`` (see ``group_key``) and ``cut``.

    Rows are drawn by ascending ``order`` (from :func:`priority`) until their ``weight`` (whole, not negative)
    adds up to the group's ``quota``; the rows where it ends are drawn if that comes nearer to it. With weights
    of 1 and a whole quota this is exactly the quota. Rows that share a value are drawn together. A group with
    less than its quota is drawn whole. ``quotas`` has one row for each group.
    """
    narrow = rows.select(group_key(by).alias("group"), F.col(order).alias("_order"), weight.cast("long").alias("_weight"))
    part = quotas.select(group_key(by).alias("group"), F.col(quota).cast("double").alias("_quota"), F.lit(0).cast("long").alias("_before"))
    above, whole = None, None
    upto = F.sum("_weight").over(Window.partitionBy("group").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)) + F.col("_before")
    for bits in STEPS:
        # Rows are joined by range, not by group, which may hold a third of them.
        inside = narrow if above is None else narrow.withColumn("_at", F.shiftright("_order", above)).join(part.select("group", "_at"), ["group", "_at"])
        sums = inside.groupBy("group", F.shiftright("_order", bits).alias("_value")).agg(F.sum("_weight").alias("_weight"))
        ends = F.min(F.when(F.col("_upto") >= F.col("_quota"), F.struct("_value", "_upto", "_weight"))).alias("_end")
        found = sums.join(part.select("group", "_quota", "_before"), "group").withColumn("_upto", upto).groupBy("group", "_quota").agg(ends)
        if whole is None:
            whole = found.where("_end IS NULL").select("group", F.lit(2**PRIORITY_BITS - 1).alias("cut"))
        part = found.where("_end IS NOT NULL").select("group", "_quota", (F.col("_end._upto") - F.col("_end._weight")).alias("_before"),
                                                      F.col("_end._value").alias("_at"), F.col("_end._weight").alias("_last"))
        above = bits
    nearer = F.col("_before") + F.col("_last") / 2 < F.col("_quota")
    return part.select("group", F.when(nearer, F.col("_at")).otherwise(F.col("_at") - 1).alias("cut")).union(whole)
