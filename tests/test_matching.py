"""Matching operators: golden optimal totals, greedy order, proposal rounds against
the sequential loop, band join against brute force, exact strata quotas."""

from __future__ import annotations

import itertools
import random
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import matching as mt

# Published power-plant distances: rows are controls, columns the cases 3, 5, 9, 18, 20, 22, 24.
CASES = [3, 5, 9, 18, 20, 22, 24]
PLANT_DISTANCES = {
    1: [28, 24, 10, 7, 17, 20, 14], 2: [0, 3, 18, 28, 20, 31, 32], 4: [3, 0, 14, 24, 16, 28, 29],
    6: [22, 22, 18, 8, 32, 35, 30], 7: [14, 10, 4, 14, 18, 20, 18], 8: [30, 27, 12, 2, 26, 29, 24],
    10: [17, 14, 5, 10, 20, 22, 17], 11: [28, 26, 11, 6, 18, 20, 16], 12: [26, 24, 9, 12, 12, 14, 9],
    13: [28, 24, 10, 0, 24, 26, 22], 14: [20, 16, 14, 24, 0, 12, 12], 15: [22, 19, 12, 22, 2, 9, 10],
    16: [23, 20, 5, 4, 20, 22, 17], 17: [26, 23, 14, 24, 6, 5, 6], 19: [21, 18, 22, 32, 7, 15, 16],
    21: [18, 16, 10, 20, 4, 12, 14], 23: [34, 31, 16, 18, 14, 9, 4], 25: [40, 37, 22, 16, 20, 11, 8],
    26: [28, 25, 28, 38, 14, 12, 17],
}


def plant_edges() -> list[tuple[int, int, float]]:
    return [(case, ctrl, float(row[i])) for ctrl, row in PLANT_DISTANCES.items()
            for i, case in enumerate(CASES)]


@pytest.mark.parametrize("lo,hi,total,expected", [
    (1, 13, 19, 87), (1, 4, 19, 91), (2, 3, 19, 118), (2, 2, 14, 71), (1, 3, 14, 45), (1, 4, 14, 43)])
def test_min_cost_assignment_golden_totals(lo, hi, total, expected):
    ctrls = sorted(PLANT_DISTANCES)
    arcs = [(CASES.index(a), ctrls.index(b), d) for a, b, d in plant_edges()]
    ok, chosen, cost = mt.min_cost_assignment(CASES, ctrls, arcs, lo, hi, total)
    assert ok and cost == expected and len(chosen) == total
    per_case = pd.Series([c for c, _, _ in chosen]).value_counts()
    assert per_case.min() >= lo and per_case.max() <= hi
    assert len({k for _, k, _ in chosen}) == total


def test_optimal_match_job_on_golden_matrix(spark):
    edges = spark.createDataFrame([("b", a, b, d) for a, b, d in plant_edges()],
                                  "blk string, case_id long, control_id long, distance double")
    out = mt.optimal_match(edges, "case_id", "control_id", "distance", ["blk"], 2, 2, total=14)
    rows = out.collect()
    assert all(r["feasible"] for r in rows) and len(rows) == 14
    assert rows[0]["total_distance"] == 71.0


def exhaustive_overall(edges: list[tuple], ratio: float) -> float:
    """Least distance with all matchable cases served by 1-2 controls and one total of pairs, over every set of edges."""
    options = {}
    for size in range(len(edges) + 1):
        for chosen in itertools.combinations(edges, size):
            cases = pd.Series([(b, a) for b, a, _, _ in chosen], dtype=object).value_counts()
            if len({(b, k) for b, _, k, _ in chosen}) == size and (size == 0 or cases.max() <= 2):
                key = (len(cases), size)
                options[key] = min(options.get(key, float("inf")), sum(d for *_, d in chosen))
    n = max(cases for cases, _ in options)
    most = max(size for cases, size in options if cases == n)
    return options[n, min(int(ratio * n + 1e-9), most)]


@pytest.mark.parametrize("seed", range(3))
def test_one_total_over_all_blocks_equals_exhaustive_search(spark, seed):
    rng = random.Random(seed)
    every = [(b, a, 10 * i + k, rng.randint(1, 9) / 4) for i, b in enumerate(["x", "y", None]) for a in (1, 2) for k in range(3)]
    edges = rng.sample(every, 11)
    frame = spark.createDataFrame(edges, "blk string, case_id long, control_id long, distance double")
    got = mt.optimal_match_overall(frame, "case_id", "control_id", "distance", ["blk"], 2, 1.5).toPandas()
    assert got.control_id.is_unique and got.groupby(["blk", "case_id"], dropna=False).size().max() <= 2
    assert set(zip(got.case_id, got.control_id, got.distance)) <= {e[1:] for e in edges}
    assert got.distance.sum() == pytest.approx(exhaustive_overall(edges, 1.5))


def test_parts_are_solved_in_many_tasks(spark):
    edges = spark.range(60).selectExpr("'b' AS blk", "id AS _part", "id AS _case", "100 + id AS _ctrl", "1.5D AS _d")
    tasks = mt._cost_curves(edges, ["blk"], (1, 2)).select("cases", F.spark_partition_id().alias("task")).toPandas()
    assert len(tasks) == 60 and tasks.task.nunique() > 4


def test_overall_total_of_no_edges_is_empty(spark):
    none = spark.createDataFrame([], "blk string, case_id long, control_id long, distance double")
    assert mt.optimal_match_overall(none, "case_id", "control_id", "distance", ["blk"], 2, 1.2).count() == 0
    assert mt.optimal_match(none, "case_id", "control_id", "distance", ["blk"], 1, 2, total_ratio=1.5).count() == 0


def test_optimal_match_reports_infeasible_block(spark):
    edges = spark.createDataFrame([("x", 1, 10, 1.0), ("x", 2, 10, 2.0)],
                                  "blk string, case_id long, control_id long, distance double")
    out = mt.optimal_match(edges, "case_id", "control_id", "distance", ["blk"], 1, 2,
                           total_ratio=1.5).collect()
    assert len(out) == 1 and out[0]["feasible"] is False


def greedy_reference(edges: list[tuple[int, int, float]], k: int) -> set[tuple[int, int, int]]:
    """The plain sequential loop: round by round, cases in ID order, nearest untaken control."""
    taken, out = set(), set()
    cases = sorted({e[0] for e in edges})
    for r in range(1, k + 1):
        for c in cases:
            opts = sorted((d, b) for a, b, d in edges if a == c and b not in taken)
            if opts:
                taken.add(opts[0][1])
                out.add((c, opts[0][1], r))
    return out


def run_greedy(spark, edges, k, blocks=None):
    """Greedy assignment through the operator; ``blocks`` maps a case to its block
    (blocks must not share controls), one block by default."""
    df = spark.createDataFrame([(a, b, d, (blocks or {}).get(a, 0)) for a, b, d in edges],
                               "case_id long, control_id long, distance double, blk int")
    res = mt.greedy_assign(df, "case_id", "control_id", k, F.col("case_id"),
                           [F.col("distance"), F.col("control_id")])
    return {(r["case_id"], r["control_id"], r["round"]) for r in res.collect()}


def test_greedy_rounds_store_turns_instead_of_edges(spark, monkeypatch):
    rng = random.Random(5)
    edges = [(case, 1000 + control, rng.randint(0, 40) / 8) for case in range(30) for control in range(90)]
    stored, store = [], mt.materialize
    monkeypatch.setattr(mt, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    assert run_greedy(spark, edges, 2) == greedy_reference(edges, 2)
    sizes = [df.count() for df in stored]
    assert sizes[0] == len(edges) and max(sizes[1:]) <= 2 * 30


def test_greedy_goes_on_when_all_listed_controls_are_taken(spark):
    edges = [(case, 1000 + control, float(control)) for case in range(25) for control in range(60)]
    assert run_greedy(spark, edges, 3) == greedy_reference(edges, 3)


def test_greedy_golden_rounds(spark):
    got = run_greedy(spark, [(a, b, d) for a, b, d in plant_edges()], 2)
    round1 = {c: k for c, k, r in got if r == 1}
    round2 = {c: k for c, k, r in got if r == 2}
    assert [round1[c] for c in CASES] == [2, 4, 7, 13, 14, 17, 23]
    assert [round2[c] for c in CASES] == [10, 21, 16, 8, 15, 25, 12]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_proposal_rounds_equal_sequential_loop(spark, seed):
    rnd = random.Random(seed)
    edges = []
    for case in range(1, 25):
        for ctrl in rnd.sample(range(100, 130), 6):
            # Distances on a coarse grid so that ties occur; controls belong to one block.
            edges.append((case, ctrl * 2 + case % 2, float(rnd.randint(0, 4))))
    blocks = {case: case % 2 for case in range(1, 25)}
    expected = greedy_reference(edges, 2)
    assert run_greedy(spark, edges, 2, blocks) == expected


def test_band_join_equals_brute_force(spark):
    rnd = random.Random(7)
    left = [(i, rnd.choice("ab"), round(rnd.uniform(0, 5), 1)) for i in range(40)]
    right = [(j, rnd.choice("ab"), round(rnd.uniform(0, 5), 1)) for j in range(40)]
    left.append((99, "a", None))
    L = spark.createDataFrame(left, "lid int, lk string, lx double")
    R = spark.createDataFrame(right, "rid int, rk string, rx double")
    got = {(r["lid"], r["rid"]) for r in mt.band_join(L, R, [("lk", "rk")], [("lx", "rx", 0.5)]).collect()}
    want = {(a, b) for (a, ka, xa), (b, kb, xb) in itertools.product(left, right)
            if xa is not None and ka == kb and abs(xa - xb) <= 0.5}
    assert got == want


def test_exact_match_keeps_smallest_ids_per_arm(spark):
    rows = [(i, i % 2, "s1" if i < 10 else None) for i in range(16)] + [(100, 0, "only0")]
    df = spark.createDataFrame(rows, "id long, arm int, key string")
    kept = mt.exact_match(df, "id", "arm", ["key"]).collect()
    by = {}
    for r in kept:
        by.setdefault((r["key"], r["arm"]), []).append(r["id"])
    assert sorted(by[("s1", 0)]) == [0, 2, 4, 6, 8] and sorted(by[("s1", 1)]) == [1, 3, 5, 7, 9]
    assert sorted(by[(None, 0)]) == [10, 12, 14] and sorted(by[(None, 1)]) == [11, 13, 15]
    assert ("only0", 0) not in by


@pytest.mark.parametrize("whole_rows", [100_000, 5])
def test_exact_match_ranks_small_and_large_strata_alike(spark, monkeypatch, whole_rows):
    monkeypatch.setattr(mt, "WHOLE_STRATUM_ROWS", whole_rows)
    rnd = random.Random(3)
    rows = [(f"c{i:03}", rnd.choice([0, 0, 0, 1, 2, None]), rnd.choice(["a", "b", None]), rnd.choice([1, 2, None])) for i in range(150)]
    rows += [(f"d{i}", i % 3, "small", 1) for i in range(4)] + [(f"e{i}", i % 2, "no arm 2", 1) for i in range(20)]
    rows += [("f", 0, "repeated", 1), ("f", 0, "repeated", 1), (None, 0, "repeated", 1), ("g", 1, "repeated", 1), ("h", 2, "repeated", 1)]
    want = []
    for stratum in {r[2:] for r in rows}:
        arms = [sorted((r[0] for r in rows if r[2:] == stratum and r[1] == arm), key=lambda x: x or "") for arm in range(3)]
        q = min(map(len, arms))
        want += [(i, arm, *stratum, *map(len, arms), q) for arm, ids in enumerate(arms) for i in ids[:q]]
    kept = mt.exact_match(spark.createDataFrame(rows, "id string, arm int, k string, l int"), "id", "arm", ["k", "l"], [0, 1, 2])
    assert kept.columns == ["id", "arm", "k", "l", "n0", "n1", "n2", "q"]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_exact_match_cuts_only_large_strata_into_ranges(spark):
    df = spark.range(600).selectExpr("id", "CAST(id % 2 AS INT) AS arm", "id % 25 AS key")
    kept = mt.exact_match(df, "id", "arm", ["key"])
    assert len(kept.collect()) == 600
    ran = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "percentile_approx" not in ran


def test_overrides_pair_only_named_members_again(spark):
    from cohortlab.plans import member_matching as mm
    rows = [(i, f"e{i}", "r", "m", "l", float(i % 2), 1.0, 1.0, int(i < 2)) for i in range(6)]
    members = spark.createDataFrame(rows, "member_id long, employee_id string, role string, manager_hierarchy_5 string, work_location string, "
                                    "role_tenure_yrs double, band_tenure_yrs double, dept_tenure_yrs double, treatment_group int")
    wanted = [("e0", "e2", "include"), ("e0", "e3", "include"), ("e0", "e3", "include"), ("e1", "e4", "include"), (None, "e2", "include"),
              ("e1", None, "include"), ("e0", "e5", "include"), (None, "e5", "exclude"), ("e9", "e2", "include")]
    overrides = spark.createDataFrame(wanted, "case_employee_id string, control_employee_id string, action string")
    pairs = mm.apply_overrides(mm.caliper_pairs(members), members, overrides)
    assert sorted((r["c_employee_id"], r["k_employee_id"], r["source"]) for r in pairs.collect()) == [
        ("e0", "e2", "caliper"), ("e0", "e3", "include"), ("e0", "e4", "caliper"), ("e1", "e3", "caliper"), ("e1", "e4", "include")]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    pairing = [line.index("Join") for line in plan if "Join Inner" in line and "_bk" in line]
    named = [line.index("Join") for line in plan if "Join LeftSemi" in line]
    assert len(pairing) == len(named) == 2 and min(named) > max(pairing)


def test_greedy_match_never_reuses_controls(spark, sf001):
    from cohortlab.plans import member_matching as mm
    m = mm.greedy_match(spark, sf001).toPandas()
    assert m["control_id"].is_unique
    assert m.groupby("case_id").size().max() <= 2


def test_optimal_cost_not_above_greedy_for_same_counts(spark):
    edges = [(a, b, d) for a, b, d in plant_edges()]
    greedy = run_greedy(spark, edges, 2)
    gcost = sum(PLANT_DISTANCES[k][CASES.index(c)] for c, k, _ in greedy)
    ctrls = sorted(PLANT_DISTANCES)
    arcs = [(CASES.index(a), ctrls.index(b), d) for a, b, d in edges]
    _, _, ocost = mt.min_cost_assignment(CASES, ctrls, arcs, 2, 2, 14)
    assert gcost == 75 and ocost == 71 and ocost <= gcost


def exhaustive_optimum(n, m, arcs, lo, hi, total):
    """Least cost over every way of giving each control to at most one case."""
    cost = {(c, k): d for c, k, d in arcs}
    best = None
    for choice in itertools.product(range(-1, n), repeat=m):
        pairs = [(c, k) for k, c in enumerate(choice) if c >= 0]
        if len(pairs) != total or any((c, k) not in cost for c, k in pairs):
            continue
        per = [sum(1 for c, _ in pairs if c == i) for i in range(n)]
        if any(x < lo or x > hi for x in per):
            continue
        val = sum(cost[p] for p in pairs)
        best = val if best is None else min(best, val)
    return best


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_assignment_equals_exhaustive_search(seed):
    rnd = random.Random(seed)
    n, m = rnd.randint(1, 3), rnd.randint(1, 5)
    arcs = [(c, k, float(rnd.randint(0, 4))) for c in range(n) for k in range(m) if rnd.random() < 0.7]
    lo, hi = rnd.choice([(0, 1), (1, 1), (1, 2), (2, 2)])
    total = rnd.randint(1, n * hi)
    ok, chosen, cost = mt.min_cost_assignment(list(range(n)), list(range(m)), arcs, lo, hi, total)
    best = exhaustive_optimum(n, m, arcs, lo, hi, total)
    assert ok == (best is not None)
    if ok:
        assert cost == best and len(chosen) == total


def test_optimal_assignment_is_exact_for_fractional_distances():
    rng = random.Random(5)
    for _ in range(40):
        near = [[round(rng.uniform(0, 9), 2) * 0.3 + round(rng.uniform(0, 9), 2) for _ in range(5)] for _ in range(2)]
        arcs = [(i, j, near[i][j]) for i in range(2) for j in range(5)]
        ok, chosen, cost = mt.min_cost_assignment([0, 1], list(range(5)), arcs, 1, 3, 4)
        least = min(
            sum(near[owner][j] for j, owner in enumerate(owners) if owner is not None)
            for owners in itertools.product((None, 0, 1), repeat=5)
            if sum(o is not None for o in owners) == 4 and all(1 <= owners.count(i) <= 3 for i in (0, 1)))
        assert ok and len(chosen) == 4 and abs(cost - least) < 1e-9


def test_optimal_assignment_of_a_large_block_takes_seconds():
    # Made-up subjects: age in years and tenure in hundredths, paired within calipers.
    rng = random.Random(1)
    cases, controls = ([(rng.randint(20, 65), rng.randint(0, 2000) / 100) for _ in range(n)] for n in (750, 6000))
    arcs = [(i, j, 2.0 * abs(a - b) + abs(s - t)) for i, (a, s) in enumerate(cases) for j, (b, t) in enumerate(controls)
            if abs(a - b) <= 3 and abs(s - t) <= 0.5]
    start, steps = time.process_time(), []
    _, chosen, cost = mt.min_cost_assignment(cases, controls, arcs, 1, 2, len(arcs), steps)
    assert time.process_time() - start < 15
    extra = [s for s in steps if s is not None]
    assert len(steps) == len(chosen) and extra == sorted(extra)
    first = mt.min_cost_assignment(cases, controls, arcs, 1, 2, len(steps) - len(extra))[2]
    assert abs(first + sum(extra) - cost) < 1e-6


def test_optimal_match_of_whole_blocks_and_of_their_linked_parts_cost_the_same(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, 1000 + (i * 7 + j * j) % 60, float(rng.randint(0, 9))) for i in range(30) for j in range(4)]
    edges = spark.createDataFrame(rows, "blk string, case_id long, control_id long, distance double").dropDuplicates(["blk", "case_id", "control_id"])

    def totals():
        out = mt.optimal_match(edges, "case_id", "control_id", "distance", ["blk"], 1, 2, total_ratio=1.5)
        return {(r.blk, r.feasible, r.cases, r.pairs, r.total_distance) for r in out.collect()}

    whole = totals()
    monkeypatch.setattr(mt, "WHOLE_BLOCK", 20)
    assert totals() == whole and len(whole) == 3
