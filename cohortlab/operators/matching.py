"""Cohort matching: exact strata, caliper pairs, greedy and optimal assignment,
and record-level award passes.

Scale notes
-----------
* Candidate pairs come from :func:`band_join`: an equi-join on the exact keys
  plus a bucket of one caliper variable, one side exploded to its neighbouring
  buckets, then the real conditions. No cross join is ever planned.
* Per-stratum quotas ("keep the first q of each arm") rank each arm of a stratum in one
  task. Large strata use the bucketed row positions of :mod:`cohortlab.operators.ranking`,
  so a stratum holding a third of all rows is still ranked by many tasks.
* Greedy assignment is order dependent, but runs as rounds of proposals by all cases at
  once, which give exactly the sequential result. A round shuffles one short list for each case, not the edges.
  Where exact keys cut the subjects into groups that fit a task, no edges are made: tasks match whole groups.
* Optimal assignment solves a min-cost flow for each block in a Python task, and for each part that no
  edge links where a block is large. A part reports what each further pair would cost; a ranking of
  these costs says how many pairs it gets.
"""

from __future__ import annotations

import functools
import heapq
import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.components import connected_components
from cohortlab.operators.ranking import group_key, prefix_sums, row_positions
from cohortlab.session import checkpoint_dir, materialize, ship_package

# --------------------------------------------------------------------------- joins

def _numeric(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    return c.cast("double")


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
              bands: Sequence[tuple[str, str, float]], how: str = "inner",
              null_safe_keys: bool = False) -> DataFrame:
    """Pairs with equal keys and ``|left - right| <= limit`` on every band.

    ``keys`` are (left column, right column) pairs; ``bands`` are (left column,
    right column, limit) with numeric or date columns (dates in days). The
    first band also buckets the join: bucket width is a little over the
    limit, so a pair within the limit is in the same or a neighbouring bucket;
    the right side is exploded to its three buckets. Rows with a null band
    value never pair. A limit of 0 turns the band into an equality key.
    """
    if not bands:
        raise ValueError("band_join needs at least one band; use join for plain keys")
    lcol, rcol, limit = bands[0]
    if limit < 0:
        raise ValueError("band limits must be non-negative")
    ldt, rdt = left.schema[lcol].dataType, right.schema[rcol].dataType
    lx, rx = _numeric(F.col(lcol), ldt), _numeric(F.col(rcol), rdt)
    if limit == 0:
        lb, rb = lx, F.array(rx)
    else:
        width = float(limit) * 1.000001 + 1e-9
        lb = F.floor(lx / width)
        rbase = F.floor(rx / width)
        rb = F.array(rbase - 1, rbase, rbase + 1)
    L = left.where(F.col(lcol).isNotNull()).withColumn("_bk", lb)
    R = right.where(F.col(rcol).isNotNull()).withColumn("_bk", F.explode(rb))
    cond = L["_bk"] == R["_bk"]
    for a, b in keys:
        cond = cond & (L[a].eqNullSafe(R[b]) if null_safe_keys else (L[a] == R[b]))
    for a, b, lim in bands:
        la = _numeric(L[a], left.schema[a].dataType)
        rb_ = _numeric(R[b], right.schema[b].dataType)
        cond = cond & (F.abs(la - rb_) <= F.lit(float(lim)))
    return L.join(R, cond, how).drop(L["_bk"]).drop(R["_bk"])


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
              variables: Sequence[tuple[str, str]], limit: float) -> DataFrame:
    """Pairs with equal keys that may be within ``limit`` of each other over all variables together.

    Cells of a grid are as wide as the limit in every variable. The right side is copied to the neighbouring
    cells (3 for each variable), so each row meets only those of cells around it. The caller
    drops pairs that are too far apart. Rows with a null variable never pair.
    """
    width = float(limit) * 1.000001 + 1e-9
    present = lambda columns: functools.reduce(lambda x, y: x & y, (F.col(c).isNotNull() for c in columns))
    cell = lambda c: F.floor(F.col(c).cast("double") / width)
    around = F.array(*(F.struct(*((cell(r) + d).alias(f"_cell{i}") for i, ((_, r), d) in enumerate(zip(variables, shift))))
                       for shift in itertools.product((-1, 0, 1), repeat=len(variables))))
    a = left.where(present(x for x, _ in variables)).withColumn("_cells", F.struct(*(cell(x).alias(f"_cell{i}") for i, (x, _) in enumerate(variables))))
    b = right.where(present(x for _, x in variables)).withColumn("_cells", F.explode(around))
    same = functools.reduce(lambda x, y: x & y, (a[x] == b[y] for x, y in keys), a["_cells"] == b["_cells"])
    return a.join(b, same).drop(a["_cells"]).drop(b["_cells"])


def transform_covariates(df: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Replaces ``cols`` by pooled z-scores (sample SD; 0 for a constant column) or by
    pooled mid-ranks; nulls stay null."""
    from cohortlab.operators.ranking import value_counts, with_midranks
    if how == "standardize":
        stats = df.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                       *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
        j = df.crossJoin(F.broadcast(stats))
        out = {}
        for c in cols:
            sd = F.col(f"_sd_{c}")
            out[c] = F.when(F.col(c).isNull(), None).when(sd.isNull() | (sd == 0), 0.0).otherwise(
                (F.col(c) - F.col(f"_mu_{c}")) / sd)
        return j.withColumns(out).drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])
    if how == "rank":
        out = df
        for c in cols:
            ranks = with_midranks(value_counts(df, [], c), [], c).select(
                F.col(c).alias("_v"), F.col("midrank").alias("_mr"))
            out = (out.join(ranks, out[c] == ranks["_v"], "left")
                      .withColumn(c, F.col("_mr")).drop("_v", "_mr"))
        return out
    raise ValueError("transform must be standardize or rank")


# --------------------------------------------------------------------------- exact strata

#: One task ranks a whole stratum of up to this many rows; larger ones are cut into ranges.
WHOLE_STRATUM_ROWS = 100_000


def exact_match(df: DataFrame, id_col: str, arm_col: str, keys: list[str],
                arms: Sequence[int] = (0, 1), quota_arms: Sequence[int] | None = None
                ) -> DataFrame:
    """Keeps, in each stratum where every arm occurs, the ``q`` rows of each arm with
    the smallest ``id_col``; ``q`` is the smallest count among ``quota_arms``
    (default: all arms). Adds ``q`` and the per-arm counts ``n<arm>``.

    Strata compare with nulls equal. Rows are shuffled and sorted once, by stratum and arm,
    to be ranked and to meet their quota. Only strata of more than ``WHOLE_STRATUM_ROWS``
    rows, few by definition, are ranked in ranges by many tasks.
    """
    quota_arms = list(quota_arms or arms)
    n = {a: F.col(f"n{a}") for a in arms}
    d = df.where(F.col(arm_col).isin(*arms)).withColumn("_sk", group_key(keys))
    counts = d.groupBy("_sk").agg(*[F.count_if(F.col(arm_col) == a).alias(f"n{a}") for a in arms])
    present = F.least(*n.values()) > 0 if len(n) > 1 else n[arms[0]] > 0
    q = F.least(*[n[a] for a in quota_arms]) if len(quota_arms) > 1 else n[quota_arms[0]]
    strata = counts.withColumn("q", F.when(present, q).otherwise(0).cast("long"))

    large = strata.where(sum(n.values()) > WHOLE_STRATUM_ROWS)
    quotas = strata.where("q > 0").withColumn(arm_col, F.explode(F.array(*map(F.lit, arms)).cast(
        T.ArrayType(df.schema[arm_col].dataType))))
    in_order = Window.partitionBy("_sk", arm_col).orderBy(F.col(id_col).asc_nulls_first())
    whole = d.join(F.broadcast(large), "_sk", "left_anti").withColumn(
        "_pos", F.row_number().over(in_order)).join(quotas, ["_sk", arm_col])
    in_ranges = row_positions(d.join(F.broadcast(large.where("q > 0")), "_sk"), ["_sk", arm_col], [id_col], name="_pos")
    return whole.unionByName(in_ranges).where(F.col("_pos") <= F.col("q")).select(
        *df.columns, *[f"n{a}" for a in arms], "q")


def arm_counts(df: DataFrame, arm_col: str, keys: list[str], arms: Sequence[int]) -> DataFrame:
    """Rows per arm in each stratum where all arms occur, and the smallest count ``n_min``."""
    counts = df.where(F.col(arm_col).isin(*arms)).groupBy(*keys).agg(
        *[F.count_if(F.col(arm_col) == a).alias(f"n{a}") for a in arms])
    present = None
    for a in arms:
        cond = F.col(f"n{a}") > 0
        present = cond if present is None else present & cond
    return counts.where(present).withColumn("n_min", F.least(*[F.col(f"n{a}") for a in arms]))


# --------------------------------------------------------------------------- greedy assignment

#: Rounds of proposals that are planned as one job.
_ROUNDS_PER_JOB = 3
#: Controls on a case's list at first.
_LISTED = 8


def _ask(asking: DataFrame) -> DataFrame:
    """Everyone asks for the first control on its ``_list``. The earliest ``_turn`` holds it; others (``_lost``) strike it off.

    A control that is asked for stays taken: later on only an earlier turn can get it.
    """
    done = F.size("_list") == 0
    control = Window.partitionBy(F.get("_list", F.lit(0)), F.when(done, F.col("_turn")))
    asked = asking.withColumn("_lost", ~done & (F.col("_turn") > F.min("_turn").over(control)))
    return asked.withColumn("_list", F.when(F.col("_lost"), F.slice("_list", F.lit(2), F.size("_list"))).otherwise(F.col("_list")))


def greedy_assign(edges: DataFrame, case_col: str, control_col: str, k: int,
                  case_order: Column, preference: list[Column]) -> DataFrame:
    """Sequential greedy k:1 assignment without reuse of controls, for edges of any number and density.

    ``case_order`` orders cases; ``preference`` is a list of expressions, smallest first,
    ordering each case's edges (negate one for a descending key; end with the control ID to
    break ties). Returns the edges chosen, with ``round`` 1..k.

    Each case has a turn in each round. All turns ask for their best control at once, and each control goes to the earliest
    of them. The others ask on, until nobody is turned down. As all controls rank turns alike, that
    gives what the cases would take one after another. Turns carry a short list of their best controls; one that
    comes to its end gets a longer list of those that no earlier turn holds. So edges are read again for few cases only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    edges = materialize(edges)

    def lists(free: DataFrame, keys: list[str], width: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*preference))
        best = free.withColumn("_place", place).where(F.col("_place") <= width)
        ordered = F.sort_array(F.collect_list(F.struct("_place", control_col)))[control_col]
        return best.groupBy(*keys).agg(F.min(case_order).alias("_order"), ordered.alias("_list")).withColumn("_more", F.size("_list") == width)

    width = _LISTED
    # A case's later turn never gets a better control than its earlier one, so it starts further down.
    first = lists(edges, [case_col], width).withColumn("_round", F.explode(F.sequence(F.lit(1), F.lit(k))))
    asking = first.select(case_col, F.struct("_round", "_order").alias("_turn"), F.slice("_list", F.col("_round"), F.lit(width)).alias("_list"), "_more")
    while True:
        while True:
            for _ in range(_ROUNDS_PER_JOB):
                asking = _ask(asking.drop("_lost"))
            asking = materialize(asking.where("_more OR size(_list) > 0"))
            if asking.where("_lost").isEmpty():
                break
        held = asking.where("size(_list) > 0").drop("_lost")
        short = asking.where("size(_list) = 0").select(case_col, "_turn")
        if short.isEmpty():
            break
        width *= 4
        taken = held.select(F.col("_list")[0].alias(control_col), F.col("_turn").alias("_holder"))
        free = edges.join(short, case_col).join(taken, control_col, "left").where("_holder IS NULL OR _turn < _holder")
        asking = held.unionByName(lists(free, [case_col, "_turn"], width).drop("_order"))
    chosen = held.select(case_col, F.col("_list")[0].alias(control_col), F.col("_turn._round").cast("int").alias("round"))
    return edges.join(chosen, [case_col, control_col]).select(*edges.columns, "round")


#: Subjects of a group that one task matches; larger groups are matched by proposals over all tasks.
GROUP_LIMIT = 1_000_000
#: Controls that are listed for a case at first.
_NEAREST = 64


def _take_in_turn(group: pd.DataFrame, values: list[str], reach: float, compare: Callable, k: int) -> Iterator[tuple]:
    """The matches of one group: case, control, round and distance.

    Cases with equal values share one list of controls. It holds the nearest free ones and is made
    anew when all of them are taken.
    """
    group = group.assign(**{c: pd.factorize(group[c])[0] for c in values if group[c].dtype == object}).sort_values([values[0], "_id"])
    controls, cases = group[group["_arm"] == 0], group[group["_arm"] == 1].sort_values("_id")
    ids, known = controls["_id"].to_numpy(), {c: controls[c].to_numpy() for c in values}
    free = np.ones(len(ids), bool)

    def nearest(case: dict) -> Iterator[tuple[int, float]]:
        start, end = np.searchsorted(known[values[0]], [case[values[0]] - reach, case[values[0]] + reach])
        listed = _NEAREST
        while True:
            at = start + np.flatnonzero(free[start:end])
            near = {c: v[at] for c, v in known.items()}
            fits, distance, *before = compare(case, near)
            at, distance, *before = (x[fits] for x in (at, distance, *before))
            best = np.lexsort((ids[at], distance, *before))[:listed]
            yield from zip(at[best].tolist(), distance[best].tolist())
            if len(best) < listed:
                return
            listed *= 4

    lists: dict[tuple, Iterator] = {}
    turns = list(zip(cases["_id"].tolist(), zip(*(cases[c].tolist() for c in values))))
    for turn in range(1, k + 1):
        for case, point in turns:
            if point not in lists:
                lists[point] = nearest(dict(zip(values, point)))
            for control, distance in lists[point]:
                if free[control]:
                    free[control] = False
                    yield case, ids[control], turn, distance
                    break


def greedy_in_groups(subjects: DataFrame, id_col: str, arm_col: str, keys: list[str], band: tuple[str, float], values: list[str],
                     compare: Callable, k: int, large: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sequential greedy k:1 matching of cases (``arm_col`` 1) and controls (0) with equal ``keys``, without listing their pairs.

    Cases take turns in ascending ID, round after round; ties go to the smaller control ID. Returns ``case_id``,
    ``control_id``, ``round`` and ``distance``.

    ``band`` is a column and how far a pair may differ in it. ``compare`` gets a case's value of that
    column and of each of ``values``, and arrays of the same for controls. It returns which controls are eligible, their distances and,
    optionally, what counts before distance, smallest first and the most important last. Texts come to it as numbers that are equal
    where the texts are, nulls as -1 (texts) or NaN. Rows with a null key or band never match.

    A task reads one group of equal keys at a time, so subjects are shuffled once. ``large`` matches groups above ``GROUP_LIMIT``.
    """
    ship_package(subjects.sparkSession)
    column, limit = band
    known = subjects.dropna(subset=[*keys, column])
    sizes = known.groupBy(*keys).count().where(F.col("count") > GROUP_LIMIT).select(*keys)
    too_large = materialize(sizes)
    split = not too_large.isEmpty()
    small = known.join(F.broadcast(too_large), keys, "left_anti") if split else known
    id_type = subjects.schema[id_col].dataType
    schema = T.StructType([T.StructField("case_id", id_type), T.StructField("control_id", id_type),
                           T.StructField("round", T.IntegerType()), T.StructField("distance", T.DoubleType())])
    columns, reach = [column, *values], float(limit) * 1.000001 + 1e-9

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_take_in_turn(group, columns, reach, compare, k), columns=schema.names)

    rows = small.select(*(F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)), F.col(id_col).alias("_id"), F.col(arm_col).alias("_arm"), *columns)
    matches = rows.groupBy(*(f"_key{i}" for i in range(len(keys)))).applyInPandas(solve, schema)
    if split:
        matches = matches.unionByName(large(known.join(F.broadcast(too_large), keys, "left_semi")).select(*schema.names))
    return materialize(matches)


def nearest_free_controls(subjects: DataFrame, id_col: str, arm_col: str, value: str, keys: list[str], limit: float,
                          width: int = 8) -> DataFrame:
    """Cases (``arm_col`` 1) in ascending ID each take the nearest free control (0) on one value.

    Both have equal ``keys``, none of them null, and values at most ``limit`` apart; ties go to the smaller control ID. Returns
    ``case_id``, ``control_id`` and ``distance``.

    The controls of each group stand in a line by value. A case first knows its ``width`` neighbours on either
    side only. Cases that find all of these taken look four times as far, until each has a control or has seen all within
    the limit. So close pairs are made, not all within the limit.
    """
    known = subjects.dropna(subset=[value, *keys]).withColumn("_control", (F.col(arm_col) == 0).cast("long"))
    line = materialize(prefix_sums(known, keys, [value, id_col], ["_control"]))
    controls = line.where("_control = 1").select(*keys, F.col("cum__control").alias("_place"), F.col(id_col).alias("control_id"), F.col(value).alias("_there"))
    cases = line.where(F.col(arm_col) == 1).select(*keys, F.col("cum__control").alias("_at"), F.col(id_col).alias("case_id"), F.col(value).alias("_here"))
    cases = cases.withColumn("_width", F.lit(width).cast("long"))
    while True:
        first, last = F.col("_at") - F.col("_width") + 1, F.col("_at") + F.col("_width")
        near = cases.withColumn("_place", F.explode(F.sequence(first, last))).join(controls, [*keys, "_place"])
        near = near.withColumn("distance", F.abs(F.col("_here") - F.col("_there")))
        # Controls beyond the outermost ones seen are at least that far away; nearer ones are known in full.
        ends = F.when(F.col("_place").isin(first, last), F.col("distance"))
        near = materialize(near.withColumn("_seen", F.min(ends).over(Window.partitionBy("case_id"))))
        edges = near.where((F.col("distance") <= limit) & (F.col("_seen").isNull() | (F.col("distance") < F.col("_seen"))))
        matches = materialize(greedy_assign(edges.select("case_id", "control_id", "distance"), "case_id", "control_id", 1,
                                            F.col("case_id"), [F.col("distance"), F.col("control_id")]).drop("round"))
        short = near.where(F.col("_seen") <= limit).select("case_id").distinct().join(matches, "case_id", "left_anti")
        short = materialize(short.withColumn("_short", F.lit(True)))
        if short.isEmpty():
            return matches
        cases = materialize(cases.join(short, "case_id", "left").withColumn(
            "_width", F.when(F.col("_short"), 4 * F.col("_width")).otherwise(F.col("_width"))).drop("_short"))


# --------------------------------------------------------------------------- optimal assignment

def min_cost_assignment(cases: list, controls: list, arcs: list[tuple[int, int, float]],
                        min_per_case: int, max_per_case: int, total: int,
                        steps: list[float | None] | None = None
                        ) -> tuple[bool, list[tuple[int, int, float]], float]:
    """Min-cost flow: exactly ``total`` pairs, each case ``min..max`` controls, each
    control at most once, least summed cost.

    ``arcs`` are (case index, control index, cost). One unit after the other takes the cheapest path to a free
    control, which may move controls between cases on its way. A search follows each case's arcs from the nearest
    control on and ends at the first free one, so it only sees the surroundings of its case. First every case gets its
    ``min_per_case`` units, or as many of them as can be had; further units go where they add least. Costs count as
    whole multiples of their smallest binary fraction, so all sums are exact. Returns (feasible, chosen arcs, cost).

    ``steps`` receives what each further pair adds to the cost, which never falls; None stands
    for the pairs that the lower bound asks for, which come first.
    """
    n = len(cases)
    ratios = [float(c).as_integer_ratio() for _, _, c in arcs]
    unit = max((d for _, d in ratios), default=1)
    whole = [a * (unit // d) for a, d in ratios]
    big, inf = 2 * sum(map(abs, whole)) + 2, float("inf")  # the price of a unit that stays without a control
    near: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
    for arc, ((case, control, _), cost) in enumerate(zip(arcs, whole)):
        near[case].append((cost, control, arc))
    for some in near:
        some.sort()
    # No arc costs less than both its ends' prices together, except those in use, which cost no more. Free controls have none.
    price = [some[0][0] if some else 0 for some in near]
    discount = [0] * len(controls)
    held: dict[int, int] = {}  # the arc in use of each taken control

    def search(start: int, may_lack: bool) -> tuple:
        """The cheapest way to one more unit for a case: its length beyond the case's price, its end and all that it saw."""
        reached, seen, entry, via = {start: 0}, {}, {}, {}
        best, end = (big - price[start], (start, None)) if may_lack else (inf, None)
        heap, done = [(0, start)], set()
        while heap and heap[0][0] < best:
            far, case = heapq.heappop(heap)
            if case in done:
                continue
            done.add(case)
            if may_lack and far + big - price[case] < best:
                best, end = far + big - price[case], (case, None)
            ahead = far - price[case]
            for cost, control, arc in near[case]:
                if ahead + cost >= best:
                    break
                used = held.get(control)
                length = ahead + cost - discount[control]
                if used == arc or length >= best or length >= seen.get(control, inf):
                    continue
                seen[control], via[control] = length, arc
                if used is None:
                    best, end = length, (case, control)
                    continue
                holder = arcs[used][0]
                length += price[holder] + discount[control] - whole[used]
                if length < reached.get(holder, inf):
                    reached[holder], entry[holder] = length, control
                    heapq.heappush(heap, (length, holder))
        return best, end, reached, seen, entry, via

    def take(start: int, found: tuple) -> None:
        length, (case, control), reached, seen, entry, via = found
        for i, far in reached.items():
            if far < length:
                price[i] += length - far
        for j, far in seen.items():
            if far < length:
                discount[j] -= length - far
        if control is not None:
            held[control] = via[control]
        while case != start:
            control = entry[case]
            held[control] = via[control]
            case = arcs[via[control]][0]

    for _ in range(min_per_case):
        for i in range(n):
            take(i, search(i, True))
    if len(held) > total:
        _, chosen, cost = min_cost_assignment(cases, controls, arcs, 0, min_per_case, total)
        if steps is not None:
            steps.extend([None] * len(chosen))
        return False, chosen, cost
    if steps is not None:
        steps.extend([None] * len(held))
    # A case's next unit never gets cheaper, so what it cost when last looked at is the least that it can cost now.
    waiting = [(price[i], i, max_per_case - min_per_case) for i in range(n) if max_per_case > min_per_case]
    heapq.heapify(waiting)
    while waiting and len(held) < total:
        _, i, room = heapq.heappop(waiting)
        found = search(i, False)
        if found[1] is None:
            continue
        cost = price[i] + found[0]
        if waiting and cost > waiting[0][0]:
            heapq.heappush(waiting, (cost, i, room))
            continue
        take(i, found)
        if steps is not None:
            steps.append(cost / unit)
        if room > 1:
            heapq.heappush(waiting, (cost, i, room - 1))
    chosen = [arcs[a] for a in sorted(held.values())]
    per_case = [0] * n
    for case, _, _ in chosen:
        per_case[case] += 1
    feasible = len(chosen) == total and all(x >= min_per_case for x in per_case)
    return feasible, chosen, float(sum(c for _, _, c in chosen))


#: Edges of a block that one task solves; larger blocks are cut into the parts that no edge links.
WHOLE_BLOCK = 200_000


def _linked_parts(edges: DataFrame, block: list[str]) -> DataFrame:
    """Adds ``_part``: edges of a large block that share no case or control, not even through others, differ in it."""
    key = group_key(block)
    sizes = edges.groupBy(key.alias("_block")).count().where(F.col("count") > WHOLE_BLOCK)
    large = materialize(sizes.select("_block"))
    whole = F.lit(0).cast("long").alias("_part")
    if large.isEmpty():
        return edges.select("*", whole)
    keyed, large = edges.withColumn("_block", key), F.broadcast(large)
    small = keyed.join(large, "_block", "left_anti").select(*edges.columns, whole)
    node = lambda side, c: F.struct(F.col("_block").alias("block"), F.lit(side).alias("side"), F.col(c).cast("string").alias("id"))
    ends = keyed.join(large, "_block", "left_semi").withColumns({"_from": node("case", "_case"), "_to": node("control", "_ctrl")})
    parts = connected_components(ends, "_from", "_to").select(F.col("node").alias("_from"), F.xxhash64("component").alias("_part"))
    return small.unionByName(ends.join(parts, "_from").select(*edges.columns, "_part"))


def _solve(part: pd.DataFrame, limits: tuple[int, int], total: int, steps: list | None = None) -> pd.DataFrame:
    """The chosen rows of one part's edges."""
    part = part.sort_values(["_case", "_ctrl"])
    (case, cases), (control, controls) = (pd.factorize(part[c], sort=True) for c in ("_case", "_ctrl"))
    arcs = list(zip(case.tolist(), control.tolist(), part["_d"].tolist()))
    _, chosen, _ = min_cost_assignment(list(cases), list(controls), arcs, *limits, total, steps)
    return pd.DataFrame([(cases[a], controls[b], d) for a, b, d in chosen], columns=["_case", "_ctrl", "_d"])


def _by_part(edges: DataFrame, block: list[str], solve, schema: T.StructType) -> DataFrame:
    """Runs ``solve`` on the edges of every part.

    Parts take few bytes but long to solve, so they are dealt over all shuffle partitions; Spark would
    otherwise merge them into one or two tasks for their small size.
    """
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(tasks, *block, "_part").groupBy(*block, "_part").applyInPandas(solve, schema)


def _cost_curves(edges: DataFrame, block: list[str], limits: tuple[int, int]) -> DataFrame:
    """One row for each part: its cases, the pairs its lower limits take (``base``) and what each further pair costs."""
    fields = [edges.schema[c] for c in [*block, "_part"]]
    schema = T.StructType([*fields, T.StructField("cases", T.LongType()), T.StructField("base", T.LongType()),
                           T.StructField("steps", T.ArrayType(T.DoubleType()))])

    def curve(key, part):
        steps = []
        _solve(part, limits, len(part), steps)
        more = [s for s in steps if s is not None]
        return pd.DataFrame([(*key, part["_case"].nunique(), len(steps) - len(more), more)], columns=schema.names)

    return _by_part(edges, block, curve, schema)


def _pairs_at_totals(edges: DataFrame, curves: DataFrame, totals: DataFrame, block: list[str], scope: list[str],
                     limits: tuple[int, int]) -> DataFrame:
    """The cheapest pairs that reach the total of each scope (``extra`` pairs beyond its parts' ``base``).

    Further pairs of a part never get cheaper, so the scope's cheapest steps are the first ones of every part.
    """
    part = group_key([*block, "_part"]).alias("_key")
    steps = curves.select(*block, "_part", F.posexplode("steps").alias("_step", "_cost"))
    ranked = row_positions(steps, scope, ["_cost", "_part", "_step", *(c for c in block if c not in scope)], "_rank")
    limited = ranked.select(part, "_rank", group_key(scope).alias("_scope")).join(
        totals.select(group_key(scope).alias("_scope"), "extra"), "_scope").where("_rank <= extra")
    goals = curves.select(part, "base").join(limited.groupBy("_key").agg(F.count("*").alias("more")), "_key", "left").select(
        "_key", (F.col("base") + F.coalesce("more", F.lit(0))).alias("_goal"))
    wanted = edges.withColumn("_key", part).join(goals, "_key").drop("_key")
    keys = [edges.schema[c] for c in block]
    schema = T.StructType([*keys, *(edges.schema[c] for c in ("_case", "_ctrl", "_d"))])

    def solve(key, part):
        chosen = _solve(part, limits, int(part["_goal"].iloc[0]))
        for i, c in enumerate(block):
            chosen.insert(i, c, key[i])
        return chosen

    return _by_part(wanted, block, solve, schema)


def _plain_edges(edges: DataFrame, case_col: str, control_col: str, dist_col: str, block: list[str]) -> DataFrame:
    known = edges.where(F.col(dist_col).isNotNull()).select(
        *block, F.col(case_col).alias("_case"), F.col(control_col).alias("_ctrl"), F.col(dist_col).cast("double").alias("_d"))
    return materialize(_linked_parts(materialize(known), block))


def optimal_match(edges: DataFrame, case_col: str, control_col: str, dist_col: str,
                  block: list[str], min_per_case: int, max_per_case: int,
                  total_ratio: float | None = None, total: int | None = None) -> DataFrame:
    """Variable-ratio optimal matching within each block.

    In each block, ``n`` is the number of cases with an edge and the number of
    pairs is ``floor(total_ratio * n)`` (or ``total``). Returns one row per block
    edge chosen plus one row per infeasible block (``feasible`` false, null
    pair columns), with the block's ``cases``, ``pairs`` and ``total_distance``.
    Edges with a null distance are forbidden.

    Parts of a large block that no edge links are solved apart from each other, in tasks of their own.
    """
    if total_ratio is None and total is None:
        raise ValueError("give total_ratio or total")
    if not 0 <= min_per_case <= max_per_case or max_per_case < 1:
        raise ValueError("need 0 <= min_per_case <= max_per_case and max_per_case >= 1")
    ship_package(edges.sparkSession)
    limits = (min_per_case, max_per_case)
    e = _plain_edges(edges, case_col, control_col, dist_col, block)
    curves = materialize(_cost_curves(e, block, limits))
    want = F.lit(total) if total is not None else F.floor(F.lit(total_ratio) * F.sum("cases") + 1e-9)
    blocks = curves.groupBy(*block).agg(
        F.sum("cases").alias("cases"), want.cast("long").alias("pairs"), F.sum("base").alias("_base"),
        F.sum(F.size("steps")).alias("_room")).withColumn("extra", F.col("pairs") - F.col("_base"))
    blocks = materialize(blocks.withColumn("feasible", (F.col("_base") == F.col("cases") * min_per_case)
                                           & F.col("extra").between(0, F.col("_room"))))
    chosen = materialize(_pairs_at_totals(e, curves, blocks.where("feasible").select(*block, "extra"), block, block, limits))
    key = group_key(block)
    costs = chosen.groupBy(key.alias("_b")).agg(F.sum("_d").alias("total_distance"))
    summary = blocks.select(key.alias("_b"), *block, "feasible", "cases", "pairs")
    feasible = summary.where("feasible").join(costs, "_b").drop(*block)
    out = chosen.withColumn("_b", key).join(feasible, "_b").drop("_b").unionByName(
        summary.where("NOT feasible").drop("_b"), allowMissingColumns=True)
    return out.select(*block, F.col("_case").alias(case_col), F.col("_ctrl").alias(control_col), F.col("_d").alias(dist_col),
                      "feasible", "cases", "pairs", "total_distance")


def optimal_match_overall(edges: DataFrame, case_col: str, control_col: str, dist_col: str, block: list[str],
                          max_per_case: int, total_ratio: float) -> DataFrame:
    """Optimal matching with one number of pairs for all blocks together.

    As many cases as possible (``n``) get a control. Further controls, up to ``max_per_case`` a case, go where they
    cost least, until there are ``floor(total_ratio * n)`` pairs, or as many as can be. Returns the chosen edges.
    """
    if max_per_case < 1 or total_ratio < 1:
        raise ValueError("max_per_case and total_ratio must be at least 1")
    ship_package(edges.sparkSession)
    e = _plain_edges(edges, case_col, control_col, dist_col, block)
    curves = materialize(_cost_curves(e, block, (1, max_per_case)))
    n = F.sum("base")
    totals = curves.agg((F.floor(F.lit(total_ratio) * n + 1e-9) - n).alias("extra"))
    chosen = _pairs_at_totals(e, curves, totals, block, [], (1, max_per_case))
    return chosen.withColumnsRenamed({"_case": case_col, "_ctrl": control_col, "_d": dist_col})


# --------------------------------------------------------------------------- record award passes

def arm_quota(pairs: DataFrame, set_col: str, case_col: str, control_col: str, arm_col: str,
              arms: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Keeps case records with candidates in every arm; adds the quota (smallest arm
    count), the rank within (set, case record, arm) by distance then control, and
    ``surplus`` = rank above quota.
    """
    per = pairs.groupBy(set_col, case_col).agg(
        *[F.count_if(F.col(arm_col) == a).alias(f"_n{a}") for a in arms])
    ok = None
    for a in arms:
        c = F.col(f"_n{a}") > 0
        ok = c if ok is None else ok & c
    quota = per.where(ok).select(set_col, case_col,
                                 F.least(*[F.col(f"_n{a}") for a in arms]).cast("long").alias("quota"))
    j = pairs.join(quota, [set_col, case_col], "inner")
    w = Window.partitionBy(set_col, case_col, arm_col).orderBy("distance", control_col)
    ranked = j.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("surplus", F.col("rank") > F.col("quota"))


def award_pass(pairs: DataFrame, set_col: str, case_col: str, control_col: str, arm_col: str
               ) -> DataFrame:
    """One award pass: quota and surplus, then each control record's best pair wins;
    keeps winners and every pair of control records that have no winner.
    """
    q = arm_quota(pairs, set_col, case_col, control_col, arm_col)
    w = Window.partitionBy(set_col, control_col, arm_col).orderBy("distance", case_col)
    r = q.withColumn("_crank", F.row_number().over(w))
    r = r.withColumn("_win", (~F.col("surplus")) & (F.col("_crank") == 1))
    r = r.withColumn("_has_win", F.max(F.col("_win").cast("int")).over(
        Window.partitionBy(set_col, control_col, arm_col)))
    return r.where(F.col("_win") | (F.col("_has_win") == 0)).drop("_crank", "_win", "_has_win")


def resolve_shared_controls(pairs: DataFrame, set_col: str, case_col: str, control_col: str,
                            arm_col: str) -> DataFrame:
    """Repeats :func:`award_pass` until a pass removes nothing (the pair set only
    shrinks, so this ends). Each pass is checkpointed.
    """
    checkpoint_dir(pairs.sparkSession)
    base = [set_col, case_col, control_col, arm_col, "distance"]
    cur = pairs.select(*base).checkpoint(eager=True)
    n = cur.count()
    while True:
        nxt = award_pass(cur, set_col, case_col, control_col, arm_col).checkpoint(eager=True)
        m = nxt.count()
        if m == n:
            return nxt
        cur, n = nxt.select(*base), m
