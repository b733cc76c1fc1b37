"""Nearest free controls on one value against the plain loop, and the study built on them."""

from __future__ import annotations

import random
import statistics

import pytest

from cohortlab.operators.matching import nearest_free_controls
from cohortlab.plans import member_matching as mm


def loop(rows: list[tuple], limit: float) -> dict[int, int]:
    """``rows`` are (id, arm, group, value)."""
    free, matches = {r for r in rows if r[1] == 0}, {}
    for case, arm, group, value in sorted(rows):
        near = [(abs(value - r[3]), r[0], r) for r in free if arm == 1 and r[2] == group and abs(value - r[3]) <= limit]
        if near:
            matches[case] = min(near)[1]
            free.remove(min(near)[2])
    return matches


@pytest.mark.parametrize("width", [1, 8])
def test_equals_loop_with_ties_and_crowds(spark, width):
    rng = random.Random(width)
    values = lambda group: rng.choice([5.0, 5.25, 5.5]) if group == "crowd" else rng.randint(0, 400) / 8
    rows = [(i, rng.randint(0, 1), g, values(g)) for i, g in enumerate(rng.choices(["crowd", "wide"], k=120))]
    odd = [(900, 1, None, 5.0), (901, 0, None, 5.0), (902, 1, "crowd", None), (903, 1, "lone", 5.0)]
    df = spark.createDataFrame(rows + odd, "id long, arm int, g string, v double")
    got = nearest_free_controls(df, "id", "arm", "v", ["g"], 2.0, width).collect()
    assert {r.case_id: r.control_id for r in got} == loop(rows, 2.0) and len(got) == len({r.case_id for r in got})
    assert nearest_free_controls(df.limit(0), "id", "arm", "v", ["g"], 2.0).count() == 0


def test_study_follows_its_own_scores(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        got = mm.propensity_match_study(spark, folder).toPandas()
        groups = {r.member_id: (r.role, r.department_id) for r in spark.read.parquet(f"{folder}/members.parquet").collect()}
        rows = [(r.member_id, r.treatment_group, groups[r.member_id], r.score) for r in got.itertuples() if None not in groups[r.member_id]]
        want = loop(rows, 0.2 * statistics.stdev(got.score))
        matched = got[got.match_id.notna()]
        assert {r.member_id: r.match_id for r in matched.itertuples() if r.treatment_group == 1} == want
        assert {r.match_id: r.member_id for r in matched.itertuples() if r.treatment_group == 0} == want
