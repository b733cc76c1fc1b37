"""General table operators used by the study jobs: projections and cohort filters,
seeded random order, per-group positions, limits and quotas, group statistics,
neighbour differences, stacking, overlay merges and totals.

Choices that matter at scale:

* per-group first/last rows and group statistics are hash aggregations
  (``min_by``/``max_by``, ``groupBy``) joined back, never a sort of a whole group;
* positions within groups use the bucketed prefix sums of
  :mod:`cohortlab.operators.ranking`, so one huge group is still spread out;
* random order is a hash of a seed and the row ID, so it is the same however
  the data is partitioned and on every re-execution after a lost executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.ranking import group_key, prefix_sums, row_positions


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None, prefix: str | None = None) -> DataFrame:
    """Keeps, drops, renames or prefixes columns (checked against the schema)."""
    missing = [c for c in [*(keep or []), *drop, *(rename or {})] if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    out = df.select(*keep) if keep else df
    out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if prefix:
        out = out.select(*[F.col(c).alias(prefix + c) for c in out.columns])
    return out


def delete_if(df: DataFrame, condition: Column) -> DataFrame:
    """Drops rows where ``condition`` is true; rows where it is null are kept."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def assign_arm(df: DataFrame, col: str, mapping: Mapping[str, int], default: int | None = None,
               name: str = "arm", normalize: bool = True) -> DataFrame:
    """Arm code from group names (compared trimmed and lower-cased when ``normalize``)."""
    x = F.lower(F.trim(F.col(col))) if normalize else F.col(col)
    expr = None
    for k, v in mapping.items():
        key = k.strip().lower() if normalize else k
        expr = F.when(x == key, v) if expr is None else expr.when(x == key, v)
    expr = expr.otherwise(F.lit(default)) if default is not None else expr
    return df.withColumn(name, expr.cast("int"))


def assign_arm_from_ids(df: DataFrame, id_col: str, ids: DataFrame, name: str = "arm") -> DataFrame:
    """1 for rows whose ID is in the ``ids`` table (one column), else 0 (a left semi test)."""
    tagged = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct().withColumn("_in", F.lit(1))
    return df.join(tagged, id_col, "left").withColumn(
        name, F.coalesce(F.col("_in"), F.lit(0)).cast("int")).drop("_in")


def split_arms(df: DataFrame, arm: str, arms: Sequence[int]) -> dict[int, DataFrame]:
    """One filtered DataFrame per arm value (no data is copied)."""
    return {a: df.where(F.col(arm) == a) for a in arms}


def complete_cases(df: DataFrame, cols: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Drops rows with a missing value in ``cols`` or a blank ID."""
    out = df.dropna(subset=list(cols))
    if id_col:
        out = out.where(F.col(id_col).isNotNull() & (F.trim(F.col(id_col).cast("string")) != ""))
    return out


def priority(id_col: Column | str, seed: int | str) -> Column:
    """A seeded pseudo-random sort key: the MD5 of ``seed:id`` as hex text."""
    x = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat_ws(":", F.lit(str(seed)), x.cast("string")))


def random_order(df: DataFrame, id_col: str, seed: int | str, name: str = "priority") -> DataFrame:
    """Adds a seeded random key; ordering by (key, ID) is a reproducible shuffle."""
    return df.withColumn(name, priority(id_col, seed))


def sequence_in_group(df: DataFrame, by: Sequence[str], order: Sequence[str],
                      name: str = "seq") -> DataFrame:
    """1, 2, ... within each group in ``order`` (which must be unique within a group)."""
    return row_positions(df, list(by), list(order), name=name)


def first_in_group(df: DataFrame, by: Sequence[str], order: Sequence[str], last: bool = False
                   ) -> DataFrame:
    """The first (or last) row of each group by ``order``, as one hash aggregation."""
    others = [c for c in df.columns if c not in by]
    key = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(row, key) if last else F.min_by(row, key)
    return df.groupBy(*by).agg(pick.alias("_r")).select(*by, "_r.*")


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          name: str = "rank") -> DataFrame:
    """The best ``k`` rows per group; a constant ``k`` lets Spark limit each group
    before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def take_quota(df: DataFrame, by: Sequence[str], order: Sequence[str], quota: str,
               name: str = "seq") -> DataFrame:
    """The first ``quota`` rows of each group, the quota being a column."""
    return sequence_in_group(df, by, order, name).where(F.col(name) <= F.col(quota))


def with_group_stat(df: DataFrame, by: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """Puts group aggregates on every row (aggregate, then join back on the group)."""
    g = df.groupBy(*by).agg(*[v.alias(k) for k, v in stats.items()])
    lk = df.withColumn("_gk", group_key(list(by)))
    rk = g.withColumn("_gk", group_key(list(by))).drop(*by)
    return lk.join(rk, "_gk", "left").drop("_gk")


def running_total(df: DataFrame, order: Sequence[str], cols: Sequence[str],
                  by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sums ``cum_<col>`` in ``order`` within ``by`` (order unique per group)."""
    return prefix_sums(df, list(by), list(order), list(cols))


def neighbour_delta(df: DataFrame, order: Sequence[str], cols: Sequence[str],
                    by: Sequence[str] = (), slope_of: tuple[str, str] | None = None) -> DataFrame:
    """Previous and next values of ``cols`` (``prev_<c>``, ``next_<c>``) and optionally the
    slope ``d y / d x`` to the previous row for ``slope_of = (y, x)``; null when ``dx`` is 0.

    Meant for curves of bounded length (one group's rows meet in one task).
    """
    w = Window.partitionBy(*by).orderBy(*order)
    out = df
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))
    if slope_of:
        y, x = slope_of
        out = out.withColumn("slope", F.try_divide(F.col(y) - F.lag(y).over(w),
                                                   F.col(x) - F.lag(x).over(w)))
    return out


def stack(*dfs: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Concatenates tables by column name, keeping duplicates; with ``allow_missing``
    absent columns become nulls."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=allow_missing)
    return out


def merge_overlay(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full merge on ``on`` in which the right table's values win where it has the key;
    keys present on one side only are kept."""
    shared = [c for c in left.columns if c in right.columns and c not in on]
    l2 = left.withColumn("_l", F.lit(True))
    r2 = right.select(*on, *[F.col(c).alias(f"_r_{c}") for c in right.columns if c not in on],
                      F.lit(True).alias("_r"))
    j = l2.join(r2, list(on), "full")
    cols = [*on]
    for c in left.columns:
        if c in on:
            continue
        cols.append(F.when(F.col("_r").isNotNull(), F.col(f"_r_{c}")).otherwise(F.col(c)).alias(c)
                    if c in shared else F.col(c))
    cols += [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in on and c not in shared]
    return j.select(*cols)


def with_totals(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """Puts a one-row aggregate of the whole table on every row (broadcast of one row)."""
    tot = df.agg(*[v.alias(k) for k, v in aggs.items()])
    return df.crossJoin(F.broadcast(tot))


def summary_with_total(df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column],
                       total_label: str | None = None) -> DataFrame:
    """Group rows and a grand-total row (``by`` columns null, or ``total_label``) in one
    aggregation, with ``is_total`` marking the total."""
    out = df.rollup(*by).agg(*[v.alias(k) for k, v in aggs.items()],
                             F.grouping_id().alias("_gid"))
    full = (1 << len(by)) - 1
    out = out.where((F.col("_gid") == 0) | (F.col("_gid") == full))
    out = out.withColumn("is_total", F.col("_gid") == full).drop("_gid")
    if total_label is not None:
        out = out.withColumns({b: F.when(F.col("is_total"), F.lit(total_label)).otherwise(F.col(b))
                               for b in by})
    return out


def count_distinct(df: DataFrame, by: Sequence[str], keys: Mapping[str, Sequence[str]]
                   ) -> DataFrame:
    """Exact distinct counts of single or composite keys per group (rows with a null
    key part are not counted)."""
    return df.groupBy(*by).agg(*[F.count_distinct(*[F.col(c) for c in cols]).alias(name)
                                 for name, cols in keys.items()])


def crosstab3(df: DataFrame, strata: Column, row: Column, col: Column) -> DataFrame:
    """Three-way counts with cell, row and column percents within each stratum (a null
    stratum is a value); margins are aggregates joined back to the cells."""
    cells = (df.select(strata.alias("stratum"), row.alias("row_value"), col.alias("col_value"))
               .where(F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
               .groupBy("stratum", "row_value", "col_value").agg(F.count(F.lit(1)).alias("count")))
    s_tot = cells.groupBy("stratum").agg(F.sum("count").alias("_st"))
    r_tot = cells.groupBy("stratum", "row_value").agg(F.sum("count").alias("_rt"))
    c_tot = cells.groupBy("stratum", "col_value").agg(F.sum("count").alias("_ct"))
    def attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
        cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
        return left.join(r, cond).drop(*[f"_k_{k}" for k in keys])

    j = attach(attach(attach(cells, s_tot, ["stratum"]), r_tot, ["stratum", "row_value"]),
               c_tot, ["stratum", "col_value"])
    n = F.col("count").cast("double")
    return j.select("stratum", "row_value", "col_value", F.col("count").cast("long"),
                    (100.0 * n / F.col("_st")).alias("percent"),
                    (100.0 * n / F.col("_rt")).alias("row_percent"),
                    (100.0 * n / F.col("_ct")).alias("col_percent"))


def read_matrix_text(spark: SparkSession, path: str, width: int, sep: str = ",") -> DataFrame:
    """Headerless numeric text files as (line, item_id, label, features, valid); a
    whitespace ``sep`` splits on runs of blanks."""
    from cohortlab.sources.matrix import parse_lines
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))
    if sep.strip() == "":
        lines = lines.withColumn("line", F.regexp_replace(F.trim("line"), r"\s+", ","))
    elif sep != ",":
        lines = lines.withColumn("line", F.replace(F.col("line"), F.lit(sep), F.lit(",")))
    lines = lines.withColumn("dataset", F.lit("text"))
    return parse_lines(lines, {"text": width}).drop("dataset")



def theta_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
               condition: Column, how: str = "inner") -> DataFrame:
    """Pairs with equal ``keys`` that also meet an inequality ``condition``.

    At least one key is required: without one the join would pair every row with
    every row. Use :func:`cohortlab.operators.matching.band_join` for numeric limits.
    """
    if not keys:
        raise ValueError("theta_join needs at least one equality key")
    cond = condition
    for a, b in keys:
        cond = cond & (left[a] == right[b])
    return left.join(right, cond, how)
