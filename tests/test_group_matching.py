"""Greedy matching by groups: the same as taking turns one after another, and no pairs are listed for it."""

from __future__ import annotations

import datetime
import random

import pytest

from cohortlab.operators import matching as mt
from cohortlab.plans import member_matching as mm


@pytest.fixture(scope="module")
def subjects(spark):
    """Made-up members with few distinct values, so that many compete for the same controls."""
    rng = random.Random(3)
    day = lambda: datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(400))
    rows = [(i, int(rng.random() < 0.25), rng.choice("MF"), rng.choice(["a", "a", None]), "d", 30 + rng.randrange(8), rng.randrange(12) / 10, day())
            for i in rng.sample(range(10_000), 900)]
    return spark.createDataFrame(rows, "member_id long, treatment_group int, sex_norm string, role string, department_id string, "
                                       "age int, band_tenure_yrs double, enroll_dt date").cache()


def in_turn(rows, k, distance, fits):
    """The matches of a plain loop; ``distance`` may be a tuple that ends with it."""
    cases, free = (sorted((r for r in rows if r.treatment_group == arm), key=lambda r: r.member_id) for arm in (1, 0))
    out = set()
    for turn in range(1, k + 1):
        for c in cases:
            best = min((x for x in free if fits(c, x)), key=lambda x: (distance(c, x), x.member_id), default=None)
            if best:
                free.remove(best)
                out.add((c.member_id, best.member_id, turn))
    return out


def matched(df):
    return {(r["case_id"], r["control_id"], r["round"]) for r in df.collect()}


def no_pairs(*_, **__):
    raise AssertionError("pairs were listed")


def near(c, x):
    same = None not in (c.role, x.role) and (c.sex_norm, c.role) == (x.sex_norm, x.role)
    return same and abs(c.age - x.age) <= 3 and abs(c.band_tenure_yrs - x.band_tenure_yrs) <= 0.5


def weighted(c, x):
    return 2.0 * abs(c.age - x.age) + abs(c.band_tenure_yrs - x.band_tenure_yrs)


def test_greedy_matches_without_pairs(subjects, monkeypatch):
    want = in_turn(subjects.collect(), 2, weighted, near)
    with monkeypatch.context() as m:
        m.setattr(mm, "distance_pairs", no_pairs)
        assert matched(mm.greedy_matches(subjects)) == want
    monkeypatch.setattr(mt, "GROUP_LIMIT", 250)  # some groups are larger, some smaller
    assert matched(mm.greedy_matches(subjects)) == want


def test_greedy_matches_on_ranks_without_pairs(subjects, monkeypatch):
    spec = mm.DistanceSpec(calipers=(90.0, 90.0), transform="rank")
    with monkeypatch.context() as m:
        m.setattr(mt, "GROUP_LIMIT", 0)
        want = matched(mm.greedy_matches(subjects, 2, spec))
    monkeypatch.setattr(mm, "distance_pairs", no_pairs)
    assert want and matched(mm.greedy_matches(subjects, 2, spec)) == want


def test_later_controls_without_pairs(spark, subjects, monkeypatch):
    monkeypatch.setattr(mm, "distance_pairs", no_pairs)
    monkeypatch.setattr(mm, "greedy_subjects", lambda *_: subjects)
    want = in_turn(subjects.collect(), 2, weighted, lambda c, x: near(c, x) and x.enroll_dt > c.enroll_dt)
    got = mm.risk_set_greedy_match(spark, "")
    assert matched(got) == want and got.where("time_gap <= 0").isEmpty()


def test_caliper_matches_without_pairs(spark, monkeypatch):
    rng = random.Random(5)
    tenure = lambda: rng.randrange(16) / 10
    rows = [(i, int(rng.random() < 0.3), "r", rng.choice("mn"), rng.choice(["x", "y", None]), tenure(), tenure(), rng.choice([None, tenure()])) for i in range(500)]
    members = spark.createDataFrame(rows, "member_id long, treatment_group int, role string, manager_hierarchy_5 string, work_location string, "
                                          "role_tenure_yrs double, band_tenure_yrs double, dept_tenure_yrs double")
    monkeypatch.setattr(mm, "caliper_members", lambda *_: members)
    monkeypatch.setattr(mm, "caliper_pairs", no_pairs)
    gap = lambda c, x, t: 0.0 if None in (c[t], x[t]) else abs(c[t] - x[t])
    want = in_turn(members.collect(), 3, lambda c, x: (c.work_location != x.work_location, sum(gap(c, x, t) for t in mm.TENURES)),
                   lambda c, x: c.manager_hierarchy_5 == x.manager_hierarchy_5 and all(gap(c, x, t) <= 0.5 for t in mm.TENURES[:2]))
    assert matched(mm.nearest_controls_without_replacement(spark, "")) == want
