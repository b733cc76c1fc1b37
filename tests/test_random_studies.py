"""Rank, standardized and risk-set matching and seeded draws, against plain loops over whole tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import matching as mt
from cohortlab.operators.draws import priority, quota_cuts
from cohortlab.plans import member_matching as mm


def md5(seed, value):
    return hashlib.md5(f"{seed}:{value}".encode()).hexdigest()


def greedy_loop(subjects, near, case_order=int, control_order=int):
    """Round 1, then round 2: each case in order takes its nearest control that is left."""
    cases, controls = (subjects[subjects.treatment_group == g] for g in (1, 0))
    blocks = {k: g for k, g in controls.groupby(["sex_norm", "role", "department_id"])}
    lists = {}
    for c in cases.itertuples():
        block = blocks.get((c.sex_norm, c.role, c.department_id))
        pairs = [] if block is None else [(d, control_order(k.member_id), k.member_id) for k in block.itertuples() if (d := near(c, k)) is not None]
        lists[c.member_id] = sorted(pairs)
    taken, out = set(), {}
    for r in (1, 2):
        for c in sorted(lists, key=case_order):
            pick = next((p for p in lists[c] if p[2] not in taken), None)
            if pick:
                taken.add(pick[2])
                out[c, pick[2], r] = pick[0]
    return out


def as_dict(matches):
    return {(r["case_id"], r["control_id"], r["round"]): r["distance"] for r in matches.collect()}


def test_match_by_rank(spark, sf001):
    s = mm.greedy_subjects(spark, sf001).toPandas()
    tenth = len(s) / 10
    s["a"], s["b"] = s["age"].rank(), s["band_tenure_yrs"].rank()
    near = lambda c, k: 2 * abs(c.a - k.a) + abs(c.b - k.b) if max(abs(c.a - k.a), abs(c.b - k.b)) <= tenth else None
    assert as_dict(mm.greedy_match_by_rank(spark, sf001)) == greedy_loop(s, near)


def test_match_by_total_distance(spark, sf001):
    s = mm.greedy_subjects(spark, sf001).toPandas()
    s["a"], s["b"] = (s[c].astype(float) / s[c].astype(float).std() for c in ("age", "band_tenure_yrs"))
    near = lambda c, k: d if (d := round(((c.a - k.a) ** 2 + (c.b - k.b) ** 2) ** 0.5, 6)) <= 0.5 else None
    want = greedy_loop(s, near, lambda i: md5(mm.CASE_SEED, i), lambda i: md5(mm.CONTROL_SEED, i))
    assert len(want) > 20 and as_dict(mm.greedy_match_standardized(spark, sf001)) == pytest.approx(want)


def test_grid_join_finds_all_near_pairs(spark):
    rnd = random.Random(5)
    rows = [[(i, rnd.choice("ab"), rnd.uniform(-2, 2), rnd.choice([None, rnd.uniform(-2, 2), 0.5]), rnd.uniform(-1, 1)) for i in range(80)] for _ in "lr"]
    left, right = (spark.createDataFrame(x, f"{s}id int, {s}k string, {s}x double, {s}y double, {s}z double") for x, s in zip(rows, "lr"))
    found = mt.grid_join(left, right, [("lk", "rk")], [("lx", "rx"), ("ly", "ry"), ("lz", "rz")], 0.7)
    gap = F.sqrt((F.col("lx") - F.col("rx")) ** 2 + (F.col("ly") - F.col("ry")) ** 2 + (F.col("lz") - F.col("rz")) ** 2)
    got = [(r["lid"], r["rid"]) for r in found.where(gap <= 0.7).collect()]
    want = [(a[0], b[0]) for a in rows[0] for b in rows[1] if a[1] == b[1] and None not in (a[3], b[3]) and np.linalg.norm(np.subtract(a[2:], b[2:])) <= 0.7]
    assert sorted(got) == sorted(want) and want


def test_greedy_in_one_dense_block(spark):
    rnd = random.Random(2)
    edges = [(c, k, float(rnd.randint(0, 30))) for c in range(60) for k in range(100, 240)]
    taken, want = set(), set()
    for r in (1, 2, 3):
        for c in range(60):
            left = [(d, k) for a, k, d in edges if a == c and k not in taken]
            if left:
                taken.add(min(left)[1])
                want.add((c, min(left)[1], r))
    df = spark.createDataFrame(edges, "case_id long, control_id long, distance double")
    got = mt.greedy_assign(df, "case_id", "control_id", 3, F.col("case_id"), [F.col("distance"), F.col("control_id")])
    assert {(r["case_id"], r["control_id"], r["round"]) for r in got.collect()} == want and len(want) == 140
    none = mt.greedy_assign(df.limit(0), "case_id", "control_id", 2, F.col("case_id"), [F.col("distance"), F.col("control_id")])
    assert none.count() == 0


def test_draws_meet_every_quota(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 == 0, "b").alias("g"), priority(4, "id").alias("p"))
    quotas = spark.createDataFrame([("hot", 4321), ("b", 0), (None, 10**9)], "g string, q long")
    cuts = {r["group"][0]: r["cut"] for r in quota_cuts(rows, ["g"], "p", F.lit(1), quotas, "q").collect()}
    drawn = rows.toPandas()
    counts = {g: sum(x.p <= cuts[g] for x in drawn[drawn.g.isna() if g is None else drawn.g == g].itertuples()) for g in cuts}
    assert counts == {"hot": 4321, "b": 0, None: int(drawn.g.isna().sum())}


def test_risk_set_controls(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet").toPandas()
    drawn = mm.risk_set_controls(spark, sf001).toPandas()
    controls = {r: g.sort_values(["enroll_dt", "member_id"]) for r, g in members[members.treatment_group == 0].groupby("role")}
    by_case, places = {c: g for c, g in drawn.groupby("case_id")}, []
    for c in members[members.treatment_group == 1].itertuples():
        later = controls[c.role][controls[c.role].enroll_dt > c.enroll_dt].member_id.tolist() if c.role in controls else []
        got = by_case.pop(c.member_id, None)
        assert (0 if got is None else len(set(got.control_id))) == min(2, len(later))
        if later:
            assert set(got.eligible) == {len(later)} and sorted(got.draw) == list(range(1, len(got) + 1)) and (got.time_gap > 0).all()
            places += [(later.index(k) + 0.5) / len(later) for k in got.control_id]
    assert not by_case and abs(np.mean(places) - 0.5) < 1.5 / len(places) ** 0.5
    assert drawn.sort_values(["case_id", "draw"]).equals(mm.risk_set_controls(spark, sf001).toPandas().sort_values(["case_id", "draw"]).set_axis(drawn.sort_values(["case_id", "draw"]).index))
    other = mm.risk_set_controls(spark, sf001, seed=2).toPandas()
    assert set(zip(other.case_id, other.control_id)) != set(zip(drawn.case_id, drawn.control_id))
