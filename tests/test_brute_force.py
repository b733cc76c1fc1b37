"""Jobs without a SQL statement against plain-Python versions of the same rules,
on inputs that DuckDB derives from the stored tables (or small made-up rows)."""

from __future__ import annotations

import math
import statistics

import pandas as pd
import pytest

from cohortlab.operators import evaluation as ev
from cohortlab.operators import matching as mt
from cohortlab.plans import balance_reports as br
from cohortlab.plans import member_matching as mm
from cohortlab.plans import scoring_reports as sr

from .sql_compare import run_sql


def sequential(edges: pd.DataFrame, k: int, key) -> set[tuple[int, int, int]]:
    taken, out = set(), set()
    by_case = {c: sorted(g.itertuples(index=False), key=key) for c, g in edges.groupby("case_id")}
    for r in range(1, k + 1):
        for c in sorted(by_case):
            for e in by_case[c]:
                if e.control_id not in taken:
                    taken.add(e.control_id)
                    out.add((c, e.control_id, r))
                    break
    return out


def test_greedy_match_equals_loop(spark, sf001):
    edges = run_sql(sf001, mm.PAIR_DISTANCES_SQL)
    want = sequential(edges, 2, lambda e: (e.distance, e.control_id))
    got = {(r["case_id"], r["control_id"], r["round"]) for r in mm.greedy_match(spark, sf001).collect()}
    assert got == want


def test_nearest_without_replacement_equals_loop(spark, sf001):
    edges = run_sql(sf001, mm.CALIPER_CANDIDATE_PAIRS_SQL)
    want = sequential(edges, 3, lambda e: (-e.prefer, e.distance, e.control_id))
    got = {(r["case_id"], r["control_id"], r["round"])
           for r in mm.nearest_controls_without_replacement(spark, sf001).collect()}
    assert got == want


def test_greedy_detail_and_unmatched(spark, sf001):
    detail = mm.greedy_match_detail(spark, sf001).toPandas()
    assert (detail["diff_age"] == detail["case_age"] - detail["control_age"]).all()
    assert (detail["absdiff_band"] - (detail["case_band"] - detail["control_band"]).abs()).abs().max() < 1e-12
    un = mm.unmatched_subjects(spark, sf001).toPandas()
    assert not set(un.loc[un.side == "case", "member_id"]) & set(detail["case_id"])
    assert not set(un.loc[un.side == "control", "member_id"]) & set(detail["control_id"])


def award_reference(pairs: list[tuple]) -> set[tuple]:
    """Repeated award passes on (set, case, control, arm, distance) rows."""
    cur = set(pairs)
    while True:
        df = pd.DataFrame(sorted(cur), columns=["g", "c", "k", "a", "d"])
        counts = df.groupby(["g", "c", "a"]).size().unstack(fill_value=0)
        for a in (1, 2, 3):
            if a not in counts.columns:
                counts[a] = 0
        ok = counts[(counts[1] > 0) & (counts[2] > 0) & (counts[3] > 0)]
        quota = ok[[1, 2, 3]].min(axis=1).to_dict()
        df = df[[(g, c) in quota for g, c in zip(df.g, df.c)]].copy()
        df["quota"] = [quota[(g, c)] for g, c in zip(df.g, df.c)]
        df["rank"] = df.sort_values(["d", "k"]).groupby(["g", "c", "a"]).cumcount() + 1
        df["surplus"] = df["rank"] > df["quota"]
        df["crank"] = df.sort_values(["d", "c"]).groupby(["g", "k", "a"]).cumcount() + 1
        df["win"] = (~df["surplus"]) & (df["crank"] == 1)
        has = df.groupby(["g", "k", "a"])["win"].transform("max")
        nxt = {tuple(r) for r in df.loc[df["win"] | ~has, ["g", "c", "k", "a", "d"]].itertuples(index=False)}
        if nxt == cur:
            return nxt
        cur = nxt


def test_resolve_shared_controls_equals_loop(spark):
    import random
    rnd = random.Random(4)
    rows = set()
    for g in range(1, 4):
        for c in range(1, 6):
            for a in (1, 2, 3):
                for k in rnd.sample(range(1, 8), rnd.randint(1, 3)):
                    rows.add((g, g * 100 + c, g * 1000 + a * 10 + k, a, float(rnd.randint(0, 5))))
    df = spark.createDataFrame(sorted(rows), "match_grp int, case_line_id long, control_line_id long, "
                                             "arm int, distance double")
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in mt.resolve_shared_controls(
        df, "match_grp", "case_line_id", "control_line_id", "arm").select(
        "match_grp", "case_line_id", "control_line_id", "arm", "distance").collect()}
    assert got == award_reference(sorted(rows))


def test_thin_roc_by_variable_equals_loop(spark, sf001):
    roc = run_sql(sf001, sr.ROC_TABLE_SQL)
    pts = roc[~roc.origin].sort_values("cutpoint")
    keep, anchor = [], None
    for c in pts.cutpoint:
        if anchor is None or c - anchor >= 0.05:
            keep.append(c)
            anchor = c
    got = sorted(r["cutpoint"] for r in sr.thin_roc_by_variable(spark, sf001).collect())
    assert got == keep


def test_thin_roc_equals_loop(spark, sf001):
    roc = run_sql(sf001, sr.ROC_TABLE_SQL)
    p = roc[~roc.origin].sort_values("cutpoint").reset_index(drop=True)
    se, fp = p.sensitivity.tolist(), p.one_minus_spec.tolist()
    yd = [s - f for s, f in zip(se, fp)]
    n, ymax = len(p), max(yd)

    def slope(i, j):
        return None if fp[i] == fp[j] else (se[i] - se[j]) / (fp[i] - fp[j])

    last_full = max(i for i in range(n) if se[i] == 1.0)
    anchor, keep = 1.0, []
    for i in range(n):
        low = slope(i, i - 1) if i > 0 else None
        high = slope(i + 1, i) if i < n - 1 else None
        corner = (low is not None and (high is None or high != low) and high != 0
                  and se[i] <= anchor - 0.05 and yd[i] / ymax > 0.5)
        if yd[i] >= ymax - 1e-12 or i == last_full or corner:
            keep.append(p.cutpoint[i])
            anchor = se[i]
    got = sorted(r["cutpoint"] for r in sr.thin_roc(spark, sf001).collect())
    assert got == keep


def test_rank_sum_and_qq_against_python(spark, sf001):
    cohort = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL}),
        ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p)
        SELECT member_id, treatment_group, role_tenure_yrs FROM members WHERE employee_id IN (SELECT e FROM ids)""")
    x = cohort.dropna(subset=["role_tenure_yrs"])
    allv = x.role_tenure_yrs.rank(method="average")
    N = len(x)
    t = x.treatment_group == 1
    ns = int(t.sum())
    small_is_t = ns <= N - ns
    w = allv[t].sum() if small_is_t else allv[~t].sum()
    n_s = ns if small_is_t else N - ns
    got = {r["variable"]: r for r in br.rank_sum_test(spark, sf001).collect()}["role_tenure_yrs"]
    assert got["w"] == pytest.approx(w) and got["expected"] == pytest.approx(n_s * (N + 1) / 2)
    ssr = ((allv - (N + 1) / 2) ** 2).sum()
    assert got["variance"] == pytest.approx(n_s * (N - n_s) / (N * (N - 1)) * ssr)
    qq = br.qq_points(spark, sf001).toPandas()
    q1 = qq[(qq.treatment_group == 1) & (qq.variable == "role_tenure_yrs")].sort_values("i")
    vals = sorted(x.loc[t, "role_tenure_yrs"])
    n = len(vals)
    assert q1.value.tolist() == vals
    nd = statistics.NormalDist()
    assert all(math.isclose(a, nd.inv_cdf((i - 0.375) / (n + 0.25)), abs_tol=1e-7)
               for i, a in zip(q1.i, q1.normal_quantile))


def test_optimal_blocks_meet_limits(spark, sf001):
    pairs = mm.optimal_match(spark, sf001).toPandas()
    edges = run_sql(sf001, mm.PAIR_DISTANCES_SQL)
    merged = pairs.merge(edges, on=["case_id", "control_id"], suffixes=("", "_e"))
    assert len(merged) == len(pairs) and (merged.distance == merged.distance_e).all()
    assert pairs.control_id.is_unique
    per_case = pairs.groupby("case_id").size()
    assert per_case.between(1, 2).all()
    cost = mm.optimal_match_cost(spark, sf001).toPandas()
    total = cost[cost.sex.isna()].iloc[0]
    assert total.total_distance == pytest.approx(pairs.distance.sum())
    assert total.pairs == len(pairs)


def test_risk_set_greedy_equals_loop(spark, sf001):
    edges = run_sql(sf001, mm.RISK_SET_PAIRS_SQL)
    want = sequential(edges, 2, lambda e: (e.distance, e.control_id))
    got = mm.risk_set_greedy_match(spark, sf001).toPandas()
    assert {(r.case_id, r.control_id, r.round) for r in got.itertuples()} == want
    assert (got.time_gap > 0).all()


def test_logistic_test_gain_lift_counts(spark, sf001):
    from cohortlab.plans import model_jobs as mj
    t = mj.logistic_test_gain_lift(spark, sf001).toPandas().sort_values("grp")
    test = mj.matrix_rows(spark, sf001, "lr97", ["test"]).toPandas()
    assert t.n.sum() == len(test) and t.events.sum() == test.label.sum()
    assert t.cum_pct_captured.iloc[-1] == pytest.approx(100.0)


def test_approximate_deciles_within_tolerance(spark, sf001):
    s = run_sql(sf001, sr.SCORED_ROWS_SQL)
    got = sr.approx_gain_lift_deciles(spark, sf001).toPandas()
    for model, g in s.groupby("model"):
        n = len(g)
        desc = sorted(g.p_1, reverse=True)
        bounds = [desc[max(0, k * n // 10 - 1)] for k in range(1, 10)]
        exact = []
        for k in range(1, 11):
            hi = bounds[k - 2] if k > 1 else float("inf")
            lo = bounds[k - 1] if k < 10 else float("-inf")
            exact.append(int(((g.p_1 > lo) & (g.p_1 <= hi)).sum()))
        mine = got[got.model == model].sort_values("decile").n.tolist()
        ties = g.p_1.value_counts()
        slack = 0.002 * n + sum(int(ties.get(b, 0)) for b in bounds)
        assert sum(mine) == n
        assert all(abs(a - b) <= slack for a, b in zip(mine, exact))


def test_proposal_round_path_on_stored_tables(spark, sf001):
    edges = run_sql(sf001, mm.PAIR_DISTANCES_SQL)
    want = sequential(edges, 2, lambda e: (e.distance, e.control_id))
    subjects = mm.greedy_subjects(spark, sf001)
    got = {(r["case_id"], r["control_id"], r["round"])
           for r in mm.greedy_matches(subjects).collect()}
    assert got == want


def _pct(xs, num, den):
    xs = sorted(xs)
    n = len(xs)
    j = (n * num) // den
    return (xs[j - 1] + xs[j]) / 2 if (n * num) % den == 0 else xs[j]


def test_greedy_summaries_against_detail(spark, sf001):
    detail = mm.greedy_match_detail(spark, sf001).toPandas()
    by_round = {(r["round"], r["variable"]): r for r in mm.match_summary_by_round(spark, sf001).collect()}
    for (rnd, g) in detail.groupby("round"):
        for v in ("distance", "diff_age", "absdiff_band"):
            r = by_round[(rnd, v)]
            xs = g[v].astype(float).tolist()
            assert r["n"] == len(xs) and r["mean"] == pytest.approx(sum(xs) / len(xs))
            assert r["p25"] == pytest.approx(_pct(xs, 1, 4)) and r["median"] == pytest.approx(_pct(xs, 1, 2))
            assert r["p75"] == pytest.approx(_pct(xs, 3, 4)) and r["max"] == pytest.approx(max(xs))
    per_case = detail.groupby("case_id").agg(n_controls=("control_id", "size"),
                                             case_age=("case_age", "first"),
                                             mean_age=("control_age", "mean"))
    age_diff = (per_case.case_age - per_case.mean_age).tolist()
    by_case = {r["variable"]: r for r in mm.match_summary_by_case(spark, sf001).collect()}
    assert by_case["age_diff"]["n"] == len(age_diff)
    assert by_case["age_diff"]["median"] == pytest.approx(_pct(age_diff, 1, 2))
    assert by_case["n_controls"]["max"] == per_case.n_controls.max()


def test_location_tests_against_python(spark, sf001):
    gaps = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL})
        SELECT c.role_tenure_yrs - k.role_tenure_yrs AS g
        FROM p JOIN members c ON c.employee_id = p.case_employee_id
               JOIN members k ON k.employee_id = p.control_employee_id
        WHERE c.role_tenure_yrs IS NOT NULL AND k.role_tenure_yrs IS NOT NULL""").g
    got = {r["variable"]: r for r in br.location_tests(spark, sf001).collect()}["role_tenure_yrs"]
    n = len(gaps)
    assert got["n"] == n
    sd = gaps.std(ddof=1)
    assert got["t"] == pytest.approx(gaps.mean() / (sd / math.sqrt(n)))
    assert got["m"] == ((gaps > 0).sum() - (gaps < 0).sum()) / 2
    nz = gaps[gaps != 0]
    ranks = nz.abs().rank(method="average")
    n0 = len(nz)
    assert got["s"] == pytest.approx(ranks[nz > 0].sum() - n0 * (n0 + 1) / 4)


def test_chi_square_against_python(spark, sf001):
    coh = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL}),
        ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p)
        SELECT treatment_group AS t, upper(trim(sex)) AS s FROM members
        WHERE employee_id IN (SELECT e FROM ids) AND upper(trim(sex)) IN ('M', 'F')""")
    obs = [[((coh.t == t) & (coh.s == s)).sum() for s in ("F", "M")] for t in (0, 1)]
    n = sum(map(sum, obs))
    rows = [sum(r) for r in obs]
    cols = [obs[0][j] + obs[1][j] for j in range(2)]
    pearson = sum((obs[i][j] - rows[i] * cols[j] / n) ** 2 / (rows[i] * cols[j] / n)
                  for i in range(2) for j in range(2))
    got = br.chi_square_tests(spark, sf001).first()
    assert got["n"] == n and got["pearson"] == pytest.approx(pearson)
    phi = (obs[0][0] * obs[1][1] - obs[0][1] * obs[1][0]) / math.sqrt(rows[0] * rows[1] * cols[0] * cols[1])
    assert got["phi"] == pytest.approx(phi) and got["mh"] == pytest.approx((n - 1) * phi ** 2)


def test_fisher_per_location_against_python(spark, sf001):
    coh = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL}),
        ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p)
        SELECT work_location AS w, treatment_group AS t, upper(trim(sex)) AS s FROM members
        WHERE employee_id IN (SELECT e FROM ids) AND upper(trim(sex)) IN ('M', 'F')""")
    got = {r["work_location"]: r for r in br.fisher_exact_test(spark, sf001).collect()}
    for w, g in coh.groupby("w", dropna=False):
        key = None if pd.isna(w) else w
        a, b = int(((g.t == 0) & (g.s == "F")).sum()), int(((g.t == 0) & (g.s == "M")).sum())
        c, d = int(((g.t == 1) & (g.s == "F")).sum()), int(((g.t == 1) & (g.s == "M")).sum())
        n, r1, c1 = a + b + c + d, a + b, a + c

        def pmf(x):
            return math.comb(r1, x) * math.comb(n - r1, c1 - x) / math.comb(n, c1)

        xs = range(max(0, r1 + c1 - n), min(r1, c1) + 1)
        two = sum(pmf(x) for x in xs if pmf(x) <= pmf(a) * (1 + 1e-7))
        r = got[key]
        assert (r["a"], r["b"], r["c"], r["d"]) == (a, b, c, d)
        assert r["p_two"] == pytest.approx(min(1.0, two), abs=1e-9)
        assert r["p_left"] == pytest.approx(min(1.0, sum(pmf(x) for x in xs if x <= a)), abs=1e-9)


def test_exact_rank_sum_against_enumeration(spark, sf001):
    import itertools
    coh = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL}),
        ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p)
        SELECT manager_hierarchy_5 AS m, treatment_group AS t, band_tenure_yrs AS v FROM members
        WHERE employee_id IN (SELECT e FROM ids) AND band_tenure_yrs IS NOT NULL
          AND manager_hierarchy_5 IS NOT NULL""")
    got = {r["stratum"]: r for r in br.exact_rank_sum_test(spark, sf001).collect()
           if r["variable"] == "band_tenure_yrs"}
    checked = 0
    for m, g in coh.groupby("m"):
        ns = int((g.t == 1).sum())
        if len(g) > 12 or ns == 0 or ns == len(g):
            continue
        ranks = g.v.rank(method="average").tolist()
        small = (g.t == 1).tolist() if ns <= len(g) - ns else (g.t == 0).tolist()
        k = sum(small)
        w = sum(r for r, f in zip(ranks, small) if f)
        e = k * (len(g) + 1) / 2
        sums = [sum(c) for c in itertools.combinations(ranks, k)]
        left = sum(s <= w + 1e-9 for s in sums) / len(sums)
        right = sum(s >= w - 1e-9 for s in sums) / len(sums)
        two = sum(abs(s - e) >= abs(w - e) - 1e-9 for s in sums) / len(sums)
        r = got[m]
        assert r["w"] == pytest.approx(w)
        assert r["p_one"] == pytest.approx(min(left, right)) and r["p_two"] == pytest.approx(two)
        checked += 1
    assert checked > 0


def test_edf_statistics_against_python(spark, sf001):
    coh = run_sql(sf001, f"""
        WITH p AS ({mm.CALIPER_TOP3_PAIRS_SQL}),
        ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p)
        SELECT treatment_group AS t, dept_tenure_yrs AS v FROM members
        WHERE employee_id IN (SELECT e FROM ids) AND dept_tenure_yrs IS NOT NULL""")
    got = {(r["treatment_group"], r["variable"]): r for r in br.normality_tests(spark, sf001).collect()}
    for t, g in coh.groupby("t"):
        xs = sorted(g.v)
        n = len(xs)
        nd = statistics.NormalDist(statistics.mean(xs), statistics.stdev(xs))
        F = [nd.cdf(x) for x in xs]
        d = max(max((i + 1) / n - f for i, f in enumerate(F)), max(f - i / n for i, f in enumerate(F)))
        w2 = sum((f - (2 * i + 1) / (2 * n)) ** 2 for i, f in enumerate(F)) + 1 / (12 * n)
        a2 = -n - sum((2 * i + 1) * (math.log(F[i]) + math.log(1 - F[n - 1 - i])) for i in range(n)) / n
        r = got[(t, "dept_tenure_yrs")]
        assert r["n"] == n
        assert r["ks_d"] == pytest.approx(d, abs=1e-6)
        assert r["cvm_w2"] == pytest.approx(w2, rel=1e-5)
        assert r["ad_a2"] == pytest.approx(a2, rel=1e-5)
