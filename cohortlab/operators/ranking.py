"""Ordered work at scale: running totals, positions, mid-ranks, exact percentiles.

A window with no partition, or one partitioned by a hot key, puts every row of
that key in one task. Instead, rows are range-bucketed on the leading order
column with boundaries fixed once (approximate quantiles for numbers, a
bounded sample for other types); the running total runs inside each
(group, bucket) and the bucket totals, which are few, supply each bucket's
offset. Boundaries only change how work is balanced, never the result.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import string_sort_key

# Upper bound on range buckets per prefix sum; the default follows the shuffle partitions,
# so a group of any size is cut into pieces of roughly one partition each.
_MAX_BUCKETS = 1024


def _default_buckets(df: DataFrame) -> int:
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 8
    return max(2, min(_MAX_BUCKETS, n))


def _numeric_key(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    x = F.col(c)
    if isinstance(dt, T.StringType):
        return string_sort_key(x)
    if isinstance(dt, T.DateType):
        return F.datediff(x, F.lit("1970-01-01").cast("date")).cast("double")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(x.cast("timestamp")).cast("double")
    if isinstance(dt, T.BooleanType):
        return x.cast("int").cast("double")
    return x.cast("double")


def bucket_boundaries(df: DataFrame, c: str, n_buckets: int | None = None,
                      descending: bool = False) -> list[float]:
    """Sorted cut values that split column ``c`` into about ``n_buckets`` ranges."""
    n_buckets = n_buckets or _default_buckets(df)
    if n_buckets <= 1:
        return []
    key = _numeric_key(df, c)
    if descending:
        key = -key
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.select(key.alias("_k")).where(F.col("_k").isNotNull()).approxQuantile(
        "_k", probs, 1.0 / (4 * n_buckets))
    return sorted({float(q) for q in qs if q is not None and not math.isnan(q)})


def _bucket_expr(key: Column, cuts: list[float]) -> Column:
    if not cuts:
        return F.lit(0)
    expr = F.lit(0)
    for b in cuts:
        expr = expr + F.when(key >= F.lit(b), 1).otherwise(0)
    return expr


def group_key(by: list[str]) -> Column:
    """One struct column standing for the grouping columns; nulls compare equal."""
    if not by:
        return F.lit(0)
    return F.struct(*[F.col(b).alias(f"k{i}") for i, b in enumerate(by)])


def _ranges(df: DataFrame, lead: str, descending: bool = False, cuts: list[float] | None = None,
            n_buckets: int | None = None) -> DataFrame:
    """Adds ``_b``, the range of ``lead`` that a row lies in; later ranges hold later rows."""
    raw = _numeric_key(df, lead)
    if descending:
        raw = -raw
    key = F.coalesce(raw, F.lit(float("inf") if descending else float("-inf")))
    if cuts is not None:
        return df.withColumn("_b", _bucket_expr(key, cuts))
    # Boundaries come from a one-row aggregate joined into the same plan, so no
    # separate pass is started from the driver.
    nb = n_buckets or _default_buckets(df)
    probs = [i / nb for i in range(1, nb)]
    cut_row = df.select(raw.alias("_rk")).agg(
        F.percentile_approx("_rk", probs, 4 * nb * 25).alias("_cuts"))
    cut_arr = F.coalesce(F.col("_cuts"), F.array().cast("array<double>"))
    # The key is made before the join, once a row, and not for every boundary it is compared with.
    return df.withColumn("_rk", key).crossJoin(F.broadcast(cut_row)).withColumn(
        "_b", F.size(F.filter(cut_arr, lambda c: F.col("_rk") >= c))).drop("_cuts", "_rk")


def prefix_sums(
    df: DataFrame,
    by: list[str],
    order: list[str],
    cols: list[str],
    descending: bool = False,
    cuts: list[float] | None = None,
    n_buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``cum_<c>``: the running total of each column within ``by``, in ``order``.

    ``order`` must be unique within each group (ties would make the total
    depend on row order). Ascending order puts nulls first, descending last.
    Pass ``cuts`` to reuse boundaries computed once from a cheap scan, or an empty
    list where every group is small: each is then added up in one piece.
    """
    d1 = _ranges(df.withColumn("_g", group_key(by)), order[0], descending, cuts, n_buckets)
    if descending:
        ordering = [F.col(c).desc_nulls_last() for c in order]
    else:
        ordering = [F.col(c).asc_nulls_first() for c in order]
    w = (Window.partitionBy("_g", "_b").orderBy(*ordering)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d2 = d1.select("*", *[F.sum(c).over(w).alias(f"_w_{c}") for c in cols])
    if cuts is not None and not cuts:
        return d2.select(*df.columns, *[F.col(f"_w_{c}").alias(f"{prefix}{c}") for c in cols])
    tot = d1.groupBy("_g", "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    wo = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(
        F.col("_g").alias("_og"), F.col("_b").alias("_ob"),
        *[F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0)).alias(f"_o_{c}") for c in cols])
    res = d2.join(off, (d2["_g"] == off["_og"]) & (d2["_b"] == off["_ob"]), "inner")
    out = res.select(
        *df.columns,
        *[(F.col(f"_w_{c}") + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in cols])
    return out


def with_neighbours(df: DataFrame, by: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>``: the columns' values in the rows before and after, within ``by``.

    ``order`` must be unique within each group; nulls come first. Windows hold one range of rows each, and every
    range hands its first and last row to the ranges beside it, so a group of any size is spread over tasks.
    """
    rows = _ranges(df.withColumn("_g", group_key(by)), order[0])
    own, at = F.struct(*cols), F.struct(*order)
    near = Window.partitionBy("_g", "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = rows.withColumns({"_prev": F.lag(own).over(near), "_next": F.lead(own).over(near)})
    ranges = Window.partitionBy("_g").orderBy("_b")
    ends = rows.groupBy("_g", "_b").agg(F.min_by(own, at).alias("first"), F.max_by(own, at).alias("last")).select(
        "_g", "_b", F.lag("last").over(ranges).alias("_before"), F.lead("first").over(ranges).alias("_after"))
    near_rows = inside.join(ends, ["_g", "_b"]).withColumns(
        {"_prev": F.coalesce("_prev", "_before"), "_next": F.coalesce("_next", "_after")})
    return near_rows.select(*df.columns, *[F.col(f"_{side}")[c].alias(f"{side}_{c}") for side in ("prev", "next") for c in cols])


def row_positions(df: DataFrame, by: list[str], order: list[str], name: str = "pos",
                  descending: bool = False, cuts: list[float] | None = None) -> DataFrame:
    """Adds a 1-based position within ``by`` in ``order`` (which must be unique)."""
    d = df.withColumn("_one", F.lit(1).cast("long"))
    out = prefix_sums(d, by, order, ["_one"], descending=descending, cuts=cuts)
    return out.drop("_one").withColumnRenamed("cum__one", name)


def dense_number(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Distinct key combinations numbered 1, 2, ... in ascending key order (nulls first)."""
    distinct = df.select(*keys).distinct()
    numbered = row_positions(distinct, [], keys, name=name)
    return numbered.withColumn(name, F.col(name).cast("int"))


def value_counts(df: DataFrame, by: list[str], value: str, extra: dict[str, Column] | None = None
                 ) -> DataFrame:
    """Rows per distinct non-null value within ``by``: columns ``by``, value, ``_c`` and extras."""
    aggs = [F.count(F.lit(1)).alias("_c")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)


def with_midranks(counts: DataFrame, by: list[str], value: str, count_col: str = "_c",
                  cuts: list[float] | None = None, name: str = "midrank") -> DataFrame:
    """For a table of counts per distinct value, adds the tied values' mean position.

    Also adds ``below``: how many values in the group are strictly smaller.
    """
    ps = prefix_sums(counts, by, [value], [count_col], cuts=cuts)
    c = F.col(count_col)
    cum = F.col(f"cum_{count_col}")
    return (ps.withColumn("below", cum - c)
              .withColumn(name, (cum - c).cast("double") + (c.cast("double") + 1.0) / 2.0)
              .drop(f"cum_{count_col}"))


def _fraction(q: float | Fraction) -> Fraction:
    return q if isinstance(q, Fraction) else Fraction(str(q))


def _target_positions(qs: dict[str, float | Fraction]) -> dict[str, tuple[Column, Column]]:
    """The two positions whose values are averaged for each fraction, in a group of ``_n`` sorted values."""
    out = {}
    for name, q in qs.items():
        num, den = _fraction(q).as_integer_ratio()
        j = F.expr(f"(_n * {num}) div {den}")
        whole = (F.col("_n") * F.lit(num)) % F.lit(den) == 0
        out[name] = (F.when(whole, j).otherwise(j + 1), j + 1)
    return out


#: One task sorts a whole group of up to this many values; larger ones are cut into ranges.
WHOLE_GROUP_ROWS = 100_000


def _percentiles_of_many_groups(df: DataFrame, by: list[str], value: str, qs: dict[str, float | Fraction],
                                cuts: list[float] | None) -> DataFrame:
    """Percentiles of any number of groups: values are shuffled and sorted once, by group.

    Only groups of more than ``WHOLE_GROUP_ROWS`` values, few by definition, are cut into ranges.
    """
    rows = df.where(F.col(value).isNotNull()).select(group_key(by).alias("_g"), value)
    keys = [F.col("_g")[f"k{i}"].alias(b) for i, b in enumerate(by)]
    sizes = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    large = F.broadcast(sizes.where(F.col("_n") > WHOLE_GROUP_ROWS).select("_g"))
    in_order = Window.partitionBy("_g").orderBy(value)
    placed = rows.join(large, "_g", "left_anti").withColumn("_pos", F.row_number().over(in_order)).join(sizes, "_g")
    at = lambda position: F.sum(F.when(F.col("_pos") == position, F.col(value).cast("double")))
    whole = placed.groupBy("_g").agg(*[((at(p1) + at(p2)) / 2.0).alias(name) for name, (p1, p2) in _target_positions(qs).items()])
    in_ranges = exact_percentiles(rows.join(large, "_g", "left_semi").select(*keys, value), by, value, qs, cuts=cuts)
    return whole.select(*keys, *qs).unionByName(in_ranges)


def exact_percentiles(
    df: DataFrame,
    by: list[str],
    value: str,
    qs: dict[str, float | Fraction],
    bounded_groups: bool = True,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Percentiles that average at a jump of the empirical distribution.

    For ``n`` sorted values and fraction ``q``: with ``j = floor(n q)``, the mean of
    ``x(j)`` and ``x(j+1)`` when ``n q`` is whole, else ``x(j+1)``. Computed from
    counts per distinct value, so no group is ever sorted in one task.
    Returns one row per group with a column per entry of ``qs`` (null when the
    group has no values). ``bounded_groups`` says the groups are a small fixed
    set of labels, so the lookup table of target positions may be broadcast.
    """
    if not bounded_groups:
        return _percentiles_of_many_groups(df, by, value, qs, cuts)
    counts = value_counts(df, by, value)
    ps = prefix_sums(counts, by, [value], ["_c"], cuts=cuts)
    ps = ps.withColumn("_hi", F.col("cum__c")).withColumn("_lo", F.col("cum__c") - F.col("_c") + 1)
    n = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    specs = [F.struct(F.lit(name).alias("q"), p1.alias("p1"), p2.alias("p2"))
             for name, (p1, p2) in _target_positions(qs).items()]
    targets = (n.select(*by, F.explode(F.array(*specs)).alias("_t"))
                .select(*by, F.col("_t.q").alias("_q"),
                        F.explode(F.array(F.col("_t.p1"), F.col("_t.p2"))).alias("_pos")))
    targets = F.broadcast(targets.withColumn("_tg", group_key(by)))
    psg = ps.withColumn("_g", group_key(by))
    joined = psg.join(
        targets.select("_tg", "_q", "_pos"),
        (psg["_g"] == targets["_tg"]) & (targets["_pos"] >= psg["_lo"]) & (targets["_pos"] <= psg["_hi"]),
        "inner")
    picked = joined.groupBy("_g", *[psg[b] for b in by], "_q").agg(
        (F.sum(F.col(value).cast("double")) / 2.0).alias("_v"))
    wide = picked.groupBy(*by).pivot("_q", list(qs.keys())).agg(F.first("_v"))
    return wide
