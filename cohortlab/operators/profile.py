"""Profiling: grouped summaries, missingness, correlation, frequencies, crosstabs
and distribution summaries.

Each report is one aggregation pass over its input (partial aggregation on the
map side), followed by work on the small aggregated result. Ordered work
(cumulative frequencies, exact percentiles) goes through the bucketed prefix
sums of :mod:`cohortlab.operators.ranking`, so no single task sorts a whole
column.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.ranking import exact_percentiles, group_key, prefix_sums

# Aggregates that may be chosen by name in ``group_summary``.
NAMED_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "avg": F.avg, "mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max,
    "count": F.count, "std": F.stddev_samp, "var": F.var_samp, "median": F.median,
}


def _check_columns(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")


def group_summary(df: DataFrame, by: list[str], cols: list[str],
                  func: str | Callable[[Column], Column] = "avg", suffix: str | None = None,
                  ordered: bool = True) -> DataFrame:
    """One aggregate over many columns per group, named ``<col>_<suffix>``, plus ``cnt``."""
    _check_columns(df, by + cols)
    fn = NAMED_AGGREGATES[func] if isinstance(func, str) else func
    sfx = suffix or (func if isinstance(func, str) else "agg")
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("cnt"),
                              *[fn(F.col(c)).alias(f"{c}_{sfx}") for c in cols])
    return out.orderBy(*by) if ordered and by else out


def is_missing(df: DataFrame, c: str) -> Column:
    """Null; for strings also empty or all blanks; for floating columns also NaN."""
    dt = df.schema[c].dataType
    x = F.col(c)
    if isinstance(dt, T.StringType):
        return x.isNull() | (F.trim(x) == "")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: ``variable, n_miss, ttlcnt, miss_perc`` (a fraction), ascending by fraction.

    One scan computes every count; the wide row is then turned into rows.
    """
    cols = cols or df.columns
    _check_columns(df, cols)
    wide = df.agg(F.count(F.lit(1)).alias("_ttl"),
                  *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    long = wide.select("_ttl", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"_m{i}").alias("n_miss"))
        for i, c in enumerate(cols)])))
    return long.select(
        "variable", F.col("n_miss").cast("long"), F.col("_ttl").cast("long").alias("ttlcnt"),
        F.try_divide(F.col("n_miss").cast("double"), F.col("_ttl").cast("double")).alias("miss_perc"),
    ).orderBy("miss_perc", "variable")


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-null; null on zero variance or fewer than 2 rows."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlate_with(df: DataFrame, responses: list[str], predictors: list[str]) -> DataFrame:
    """``resp, pred, corr, abs_corr`` for every pair, strongest first, in one scan."""
    _check_columns(df, responses + predictors)
    pairs = [(r, p) for r in responses for p in predictors]
    wide = df.agg(*[pearson(F.col(p).cast("double"), F.col(r).cast("double")).alias(f"_c{i}")
                    for i, (r, p) in enumerate(pairs)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("resp"), F.lit(p).alias("pred"), F.col(f"_c{i}").alias("corr"))
        for i, (r, p) in enumerate(pairs)])))
    return long.select("resp", "pred", "corr", F.abs("corr").alias("abs_corr")).orderBy(
        F.col("abs_corr").desc_nulls_last(), "resp", "pred")


def frequency(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Count, percent and cumulative count and percent per non-null value, ascending.

    Cumulative figures run in ascending value order within ``by``.
    """
    by = by or []
    counts = (df.where(F.col(col).isNotNull()).groupBy(*by, col)
                .agg(F.count(F.lit(1)).alias("frequency")))
    ps = prefix_sums(counts, by, [col], ["frequency"])
    tot = counts.groupBy(*by).agg(F.sum("frequency").alias("_tot"))
    if by:
        j = (ps.withColumn("_jg", group_key(by))
               .join(F.broadcast(tot.withColumn("_jg", group_key(by)).drop(*by)), "_jg").drop("_jg"))
    else:
        j = ps.crossJoin(F.broadcast(tot))
    return j.select(
        *by, F.col(col).alias("value"), F.col("frequency").cast("long"),
        (100.0 * F.col("frequency") / F.col("_tot")).alias("percent"),
        F.col("cum_frequency").cast("long"),
        (100.0 * F.col("cum_frequency") / F.col("_tot")).alias("cum_percent"))


def crosstab(df: DataFrame, row: Column, col: Column) -> DataFrame:
    """Two-way counts with cell, row and column percents; rows with a null side excluded.

    The margins are aggregates of the cell table joined back to it (the grand total
    is one row), so no step gathers the whole table in one task.
    """
    cells = (df.select(row.alias("row_value"), col.alias("col_value"))
               .where(F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
               .groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("count")))
    total = cells.agg(F.sum("count").alias("_tot"))
    rows = cells.groupBy("row_value").agg(F.sum("count").alias("_rt"))
    cols = cells.groupBy("col_value").agg(F.sum("count").alias("_ct"))
    j = cells.join(rows, "row_value").join(cols, "col_value").crossJoin(F.broadcast(total))
    c = F.col("count").cast("double")
    return j.select(
        "row_value", "col_value", F.col("count").cast("long"),
        (100.0 * c / F.col("_tot")).alias("percent"),
        (100.0 * c / F.col("_rt")).alias("row_percent"),
        (100.0 * c / F.col("_ct")).alias("col_percent"))


def to_long(df: DataFrame, ids: list[str], cols: list[str], name: str = "variable",
            value: str = "value") -> DataFrame:
    """Columns to rows: one row per id and column, values cast to double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ids, cols, name, value)


DEFAULT_PERCENTILES = {"p10": Fraction(1, 10), "p25": Fraction(1, 4), "median": Fraction(1, 2),
                       "p75": Fraction(3, 4), "p90": Fraction(9, 10)}


def describe(df: DataFrame, by: list[str], cols: list[str],
             percentiles: dict[str, Fraction] | None = None, by_is_small: bool = True
             ) -> DataFrame:
    """n, mean, sum, min, max and exact percentiles of each column within ``by``.

    Percentiles average at a jump of the empirical distribution (see
    :func:`cohortlab.operators.ranking.exact_percentiles`). One row per group
    and variable; statistics are null when the group has no values.
    """
    percentiles = percentiles or DEFAULT_PERCENTILES
    long = to_long(df, by, cols)
    keys = by + ["variable"]
    base = long.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.sum("value").alias("sum"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    pct = exact_percentiles(long, keys, "value", percentiles, bounded_groups=by_is_small)
    j = (base.withColumn("_jg", group_key(keys))
             .join(pct.withColumn("_jg", group_key(keys)).drop(*keys), "_jg", "left").drop("_jg"))
    return j.select(*keys, "n", "mean", "sum", "min", "max", *percentiles.keys())
