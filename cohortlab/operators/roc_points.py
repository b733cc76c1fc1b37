"""Few points of long ROC curves that are worth reporting: corners, and points spaced along a variable.

Which point is kept depends on the one kept before it. Each step finds the next kept point of all
curves at once with one aggregate, so no curve is ever held by one task, and there are as many steps as
the curve with most kept points has.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.evaluation import roc_metrics
from cohortlab.operators.ranking import group_key, with_neighbours
from cohortlab.session import materialize


def walk(points: DataFrame, by: list[str], order: list[str], value: str, start: Column, keeps: Column) -> DataFrame:
    """Walks along each curve in ``order`` and returns the points for which ``keeps`` holds.

    ``keeps`` may read ``anchor``: the ``value`` of the point kept last, at first the aggregate ``start``.
    ``order`` must be unique within a curve.
    """
    columns = points.columns
    rows = materialize(points.withColumns({"_curve": group_key(by), "_at": F.struct(*order)}))
    place = rows.schema["_at"].dataType
    last = rows.groupBy("_curve").agg(start.alias("anchor"), F.lit(None).cast(place).alias("_from"))
    kept = []
    while True:
        ahead = rows.join(last, "_curve").where((F.col("_from").isNull() | (F.col("_at") > F.col("_from"))) & keeps)
        found = materialize(ahead.groupBy("_curve").agg(F.min_by(F.struct(*rows.columns), "_at").alias("_row")))
        if found.isEmpty():
            break
        kept.append(found.select("_row.*").select(*columns))
        last = found.select("_curve", F.col("_row")[value].alias("anchor"), F.col("_row._at").alias("_from"))
    return functools.reduce(DataFrame.unionByName, kept) if kept else points.limit(0)


def corner_points(roc: DataFrame, by: list[str], step: float = 0.05, youden_ratio: float = 0.5,
                  tolerance: float = 0.0) -> DataFrame:
    """Corners of each curve, walking up the cutpoints.

    Kept are the points of the highest Youden index and the last one that finds every event. Others are kept where the slope
    changes, sensitivity has fallen by ``step`` since the last kept point, and the Youden index
    is above ``youden_ratio`` of the highest. Values within ``tolerance`` count as equal.
    """
    points = roc_metrics(roc.where(~F.col("origin"))).select(*by, "cutpoint", "sensitivity", "one_minus_spec", "youden")
    near = with_neighbours(points, by, ["cutpoint"], ["sensitivity", "one_minus_spec"]).withColumn("_curve", group_key(by))

    def slope(side: str) -> Column:
        run = F.col("one_minus_spec") - F.col(f"{side}_one_minus_spec")
        return F.when(F.abs(run) > tolerance, (F.col("sensitivity") - F.col(f"{side}_sensitivity")) / run)

    everything = F.col("sensitivity") >= 1.0 - tolerance
    best = points.groupBy(group_key(by).alias("_curve")).agg(
        F.max("youden").alias("_most"), F.max(F.when(everything, F.col("cutpoint"))).alias("_full"))
    low, high = F.col("_low"), F.col("_high")
    turns = low.isNotNull() & (high.isNull() | ((F.abs(high - low) > tolerance) & (F.abs(high) > tolerance)))
    useful = (F.col("_most") > 0) & (F.try_divide(F.col("youden"), F.col("_most")) > youden_ratio + tolerance)
    always = (F.col("youden") >= F.col("_most") - max(tolerance, 1e-12)) | (F.col("cutpoint") == F.coalesce("_full", F.lit(float("nan"))))
    marked = near.withColumns({"_low": slope("prev"), "_high": slope("next")}).join(best, "_curve").select(
        *points.columns, always.alias("_always"), (turns & useful).alias("_turns")).where("_always OR _turns")
    far = F.col("sensitivity") <= F.col("anchor") - step + tolerance
    return walk(marked, by, ["cutpoint"], "sensitivity", F.lit(1.0), F.col("_always") | far).select(*points.columns)


def spaced_points(points: DataFrame, by: list[str], variable: str, gap: float, order: list[str] | None = None,
                  start: Column | None = None, tolerance: float = 0.0, eligible: Column | None = None) -> DataFrame:
    """Points of each curve at least ``gap`` above the last one kept in ``variable``, walking along ``order``.

    The first point is kept too, unless the aggregate ``start`` gives the value to measure from.
    Points that aren't ``eligible`` are passed over.
    """
    anchor = F.lit(None).cast("double") if start is None else start
    far = F.col(variable) - F.col("anchor") >= gap - tolerance
    wanted = F.lit(True) if eligible is None else eligible
    return walk(points, by, order or [variable], variable, anchor, wanted & (F.col("anchor").isNull() | far))
