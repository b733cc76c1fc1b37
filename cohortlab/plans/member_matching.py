"""Matching jobs over the members table: exact strata, caliper pairs with
overrides, greedy 2:1 and optimal variable-ratio matching, with their detail,
leftovers and summaries.

Cases are members with ``treatment_group`` 1 and controls those with 0.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import sum_present, upper_trim, whole_years
from cohortlab.operators import matching as mt
from cohortlab.operators import profile
from cohortlab.operators.models import fit_logistic, linear_score, save_logistic
from cohortlab.operators.ranking import dense_number, prefix_sums, row_positions
from cohortlab.session import job_table, materialize
from cohortlab.sources.tables import read_table, write_table

TENURES = ["role_tenure_yrs", "band_tenure_yrs", "dept_tenure_yrs"]
CALIPER_COLUMNS = ["member_id", "employee_id", "role", "manager_hierarchy_5", "work_location",
                   *TENURES, "treatment_group"]


# --------------------------------------------------------------------------- exact strata

def exact_match_members(spark: SparkSession, table_dir: str) -> DataFrame:
    """Equal numbers of treated and untreated members per role, sex and occupation stratum."""
    m = read_table(spark, table_dir, "members",
                   ["member_id", "treatment_group", "role", "sex", "occupation_cd"],
                   F.col("treatment_group").isin(0, 1))
    m = m.withColumn("sex_key", upper_trim("sex"))
    kept = mt.exact_match(m, "member_id", "treatment_group", ["role", "sex_key", "occupation_cd"])
    return kept.select("member_id", "treatment_group", F.col("q").alias("n_kept"))


# --------------------------------------------------------------------------- caliper pairs

def _sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    cases = members.where(F.col("treatment_group") == 1).select(
        *[F.col(c).alias(f"c_{c}") for c in members.columns])
    ctrls = members.where(F.col("treatment_group") == 0).select(
        *[F.col(c).alias(f"k_{c}") for c in members.columns])
    return cases, ctrls


def _pair_measures(df: DataFrame) -> DataFrame:
    gaps = [F.abs(F.col(f"c_{t}") - F.col(f"k_{t}")) for t in TENURES]
    return df.withColumns({
        "distance": sum_present(*gaps, empty=F.lit(0.0)),
        "prefer": F.col("c_work_location").eqNullSafe(F.col("k_work_location")).cast("int"),
    })


def caliper_pairs(members: DataFrame, caliper: float = 0.5, same_location: bool = False
                  ) -> DataFrame:
    """Case-control pairs with equal role and manager (and location when asked) and
    role and band tenure gaps within ``caliper``; adds ``distance`` and ``prefer``."""
    cases, ctrls = _sides(members)
    keys = [("c_role", "k_role"), ("c_manager_hierarchy_5", "k_manager_hierarchy_5")]
    if same_location:
        keys.append(("c_work_location", "k_work_location"))
    pairs = mt.band_join(cases, ctrls, keys,
                         [("c_role_tenure_yrs", "k_role_tenure_yrs", caliper),
                          ("c_band_tenure_yrs", "k_band_tenure_yrs", caliper)])
    return _pair_measures(pairs)


def caliper_members(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "members", CALIPER_COLUMNS,
                      F.col("treatment_group").isin(0, 1))


def caliper_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eligible pairs within role, manager and 0.5-year tenure calipers, with the
    preference flag, summed tenure distance and each case's candidate count."""
    pairs = caliper_pairs(caliper_members(spark, table_dir))
    return pairs.select(
        F.col("c_member_id").alias("case_id"), F.col("k_member_id").alias("control_id"),
        "prefer", "distance",
        F.count(F.lit(1)).over(Window.partitionBy("c_member_id")).alias("num_controls"))


def nearest_controls_1to1(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best control per case within role, manager and location and 0.3-year calipers;
    controls may be reused."""
    pairs = caliper_pairs(caliper_members(spark, table_dir), 0.3, same_location=True)
    best = pairs.groupBy(F.col("c_member_id").alias("case_id")).agg(
        F.min(F.struct("distance", F.col("k_member_id").alias("control_id"))).alias("_b"))
    return best.select("case_id", "_b.control_id", "_b.distance")


def nearest_controls_without_replacement(spark: SparkSession, table_dir: str,
                                         k: int = 3) -> DataFrame:
    """Up to three controls per case, no control reused, assigned round by round:
    preferred location first, then distance, then control ID."""
    caliper = 0.5

    def compare(case: dict, near: dict) -> tuple:
        gaps = [np.abs(case[t] - near[t]) for t in TENURES]
        fits = (gaps[0] <= caliper) & (gaps[1] <= caliper)
        return fits, sum(np.where(np.isnan(g), 0.0, g) for g in gaps), near["work_location"] != case["work_location"]

    def from_pairs(members: DataFrame) -> DataFrame:
        edges = caliper_pairs(members, caliper).select(F.col("c_member_id").alias("case_id"), F.col("k_member_id").alias("control_id"), "prefer", "distance")
        return mt.greedy_assign(edges, "case_id", "control_id", k, case_order=F.col("case_id"),
                                preference=[-F.col("prefer"), F.col("distance"), F.col("control_id")])

    return mt.greedy_in_groups(caliper_members(spark, table_dir), "member_id", "treatment_group", ["role", "manager_hierarchy_5"],
                               (TENURES[0], caliper), [*TENURES[1:], "work_location"], compare, k, from_pairs)


def clean_overrides(spark: SparkSession, table_dir: str) -> DataFrame:
    """Overrides with repeats removed and the action normalized."""
    o = read_table(spark, table_dir, "match_overrides",
                   ["override_id", "case_employee_id", "control_employee_id", "action"])
    return o.dropDuplicates(["override_id"]).withColumn("action", F.lower(F.trim("action")))


def apply_overrides(pairs: DataFrame, members: DataFrame, overrides: DataFrame) -> DataFrame:
    """Removes pairs of excluded controls and adds included pairs of a treated and an
    untreated member that are not already present; an excluded control is never
    added back. ``pairs`` carry the prefixed member columns; ``source`` tells
    where a pair came from."""
    excluded = overrides.where(F.col("action") == "exclude").where(
        F.col("control_employee_id").isNotNull()).select(
        F.col("control_employee_id").alias("k_employee_id")).distinct()
    kept = pairs.join(excluded, "k_employee_id", "left_anti").withColumn("source", F.lit("caliper"))
    inc = overrides.where(F.col("action") == "include").select(
        F.col("case_employee_id").alias("c_employee_id"),
        F.col("control_employee_id").alias("k_employee_id")).distinct()
    cases, ctrls = _sides(members)
    # Only members named by an inclusion are paired again to find the pairs already present.
    present = pairs.select("c_employee_id", "k_employee_id")
    for side in present.columns:
        present = present.join(inc.select(side), side, "left_semi")
    added = (inc.join(cases, "c_employee_id").join(ctrls, "k_employee_id")
                .join(excluded, "k_employee_id", "left_anti")
                .join(present, ["c_employee_id", "k_employee_id"], "left_anti"))
    added = _pair_measures(added).withColumn("source", F.lit("include"))
    return kept.unionByName(added.select(*kept.columns))


def override_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Caliper candidate pairs after manual exclusions and inclusions, by employee ID."""
    members = caliper_members(spark, table_dir)
    pairs = apply_overrides(caliper_pairs(members), members, clean_overrides(spark, table_dir))
    return pairs.select(F.col("c_employee_id").alias("case_employee_id"),
                        F.col("k_employee_id").alias("control_employee_id"), "source")


def caliper_match_pairs(spark: SparkSession, table_dir: str, k: int = 3,
                        columns: list[str] | None = None) -> DataFrame:
    """Each case's ``k`` best controls after overrides, reuse allowed: preferred
    location first, then distance, then control employee ID. Carries both sides'
    member columns, or only ``columns``."""
    members = caliper_members(spark, table_dir)
    pairs = apply_overrides(caliper_pairs(members), members, clean_overrides(spark, table_dir))
    w = Window.partitionBy("c_employee_id").orderBy(
        F.col("prefer").desc(), F.col("distance").asc(), F.col("k_employee_id").asc())
    best = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return materialize(best.select(*(columns or best.columns)))


def caliper_match_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """1:3 caliper matching with reuse and overrides.

    Writes the pairs, the matched cohort (every matched member once, with its
    role in the match) and a report of distinct cases and controls; returns the
    pairs.
    """
    pairs = caliper_match_pairs(spark, table_dir)
    out = pairs.select(F.col("c_employee_id").alias("case_employee_id"),
                       F.col("k_employee_id").alias("control_employee_id"),
                       "rank", "prefer", "distance")
    path = job_table(spark, table_dir, "caliper_match/pairs")
    write_table(out, path)
    stored = spark.read.parquet(path)
    write_table(matched_cohort(spark, table_dir, stored),
                job_table(spark, table_dir, "caliper_match/cohort"))
    write_table(audit(spark, table_dir, stored), job_table(spark, table_dir, "caliper_match/report"))
    return stored


def matched_cohort(spark: SparkSession, table_dir: str, pairs: DataFrame | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """Members rows of everyone in the 1:3 caliper match, once each; all columns or only ``columns``."""
    if pairs is None:
        pairs = caliper_match_pairs(spark, table_dir, columns=["c_employee_id", "k_employee_id"]).select(
            F.col("c_employee_id").alias("case_employee_id"),
            F.col("k_employee_id").alias("control_employee_id"))
    ids = pairs.select(F.col("case_employee_id").alias("employee_id")).unionByName(
        pairs.select(F.col("control_employee_id").alias("employee_id"))).distinct()
    members = read_table(spark, table_dir, "members")
    cohort = members.join(ids, "employee_id", "left_semi")
    return materialize(cohort.select(*(columns or cohort.columns)))


def audit(spark: SparkSession, table_dir: str, pairs: DataFrame) -> DataFrame:
    """Pairs, distinct cases and controls, reused controls, cohort size, unmatched cases."""
    per_control = pairs.groupBy("control_employee_id").agg(F.count(F.lit(1)).alias("_uses"))
    ids = pairs.select(F.col("case_employee_id").alias("e")).unionByName(
        pairs.select(F.col("control_employee_id").alias("e")))
    treated = read_table(spark, table_dir, "members", ["employee_id"],
                         F.col("treatment_group") == 1)
    unmatched = treated.join(pairs.select(F.col("case_employee_id").alias("employee_id")),
                             "employee_id", "left_anti")
    a = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                  F.count_distinct("case_employee_id").alias("cases"),
                  F.count_distinct("control_employee_id").alias("controls"))
    b = per_control.agg(F.count_if(F.col("_uses") > 1).alias("reused_controls"))
    c = ids.agg(F.count_distinct("e").alias("cohort"))
    d = unmatched.agg(F.count(F.lit(1)).alias("unmatched_cases"))
    return a.crossJoin(b).crossJoin(c).crossJoin(d).select(
        *[F.col(x).cast("long") for x in ("pairs", "cases", "controls", "reused_controls",
                                          "cohort", "unmatched_cases")])


def matched_cohort_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of the 1:3 caliper match: pairs, cases, controls, reuse, cohort, unmatched."""
    pairs = caliper_match_pairs(spark, table_dir).select(
        F.col("c_employee_id").alias("case_employee_id"),
        F.col("k_employee_id").alias("control_employee_id"))
    return audit(spark, table_dir, pairs)


def roster(pairs: DataFrame) -> DataFrame:
    """Matched sets from ranked pairs: each case numbered from 1 in ascending ID is
    ``match_seq`` 0 of its set and its controls follow at their rank."""
    grp = dense_number(pairs.select("case_employee_id"), ["case_employee_id"], "match_grp")
    p = pairs.join(grp, "case_employee_id")
    cases = p.select(F.col("case_employee_id").alias("employee_id"), "match_grp",
                     F.lit(0).alias("match_seq")).distinct()
    ctrls = p.select(F.col("control_employee_id").alias("employee_id"), "match_grp",
                     F.col("rank").cast("int").alias("match_seq"))
    return cases.unionByName(ctrls)


def match_roster(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roster of the 1:3 caliper match (case at position 0, controls 1 to 3); written."""
    pairs = caliper_match_pairs(spark, table_dir).select(
        F.col("c_employee_id").alias("case_employee_id"),
        F.col("k_employee_id").alias("control_employee_id"), "rank")
    path = job_table(spark, table_dir, "caliper_match/roster")
    write_table(roster(pairs), path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- greedy and optimal

@dataclass(frozen=True)
class DistanceSpec:
    """Variables, weights and calipers of a weighted distance.

    ``metric`` is ``manhattan`` (sum of w |d|) or ``euclidean`` (square root of the
    sum of w d^2, the weight not squared). ``transform`` replaces the variables,
    pooled over cases and controls, by z-scores (``standardize``) or mid-ranks
    (``rank``) before pairing, so calipers apply to transformed values. A caliper
    list shorter than the variables covers the leading ones. ``limit`` bounds the
    distance itself, which ``decimals`` rounds first.
    """
    variables: tuple[str, ...] = ("age", "band_tenure_yrs")
    weights: tuple[float, ...] = (2.0, 1.0)
    calipers: tuple[float, ...] = (3.0, 0.5)
    exact: tuple[str, ...] = ("sex_norm", "role", "department_id")
    metric: str = "manhattan"
    transform: str | None = None
    limit: float | None = None
    decimals: int | None = None

    def validate(self, columns: list[str]) -> None:
        if self.metric not in ("manhattan", "euclidean"):
            raise ValueError("metric must be manhattan or euclidean")
        if self.transform not in (None, "standardize", "rank"):
            raise ValueError("transform must be standardize or rank")
        if self.limit is not None and self.limit < 0:
            raise ValueError("the limit must be non-negative")
        if self.limit is None and not self.calipers and not self.exact:
            raise ValueError("give calipers or exact keys; an unrestricted pairing is quadratic")
        if len(self.weights) != len(self.variables):
            raise ValueError("give one weight per matching variable")
        if any(w < 0 for w in self.weights):
            raise ValueError("weights must be non-negative")
        if any(c < 0 for c in self.calipers):
            raise ValueError("calipers must be non-negative")
        if len(self.calipers) > len(self.variables):
            raise ValueError("more calipers than matching variables")
        missing = [c for c in (*self.variables, *self.exact) if c not in columns]
        if missing:
            raise ValueError(f"unknown matching columns {missing}")


GREEDY_SPEC = DistanceSpec()


def greedy_subjects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members fit for distance matching: a group of 0 or 1, sex M or F, known birth
    date and band tenure; ``age`` is completed years at enrolment."""
    m = read_table(spark, table_dir, "members",
                   ["member_id", "treatment_group", "sex", "birth_dt", "enroll_dt", "role",
                    "department_id", "band_tenure_yrs"], F.col("treatment_group").isin(0, 1))
    m = m.withColumn("sex_norm", upper_trim("sex"))
    m = m.where(F.col("sex_norm").isin("M", "F") & F.col("birth_dt").isNotNull()
                & F.col("band_tenure_yrs").isNotNull())
    return m.withColumn("age", whole_years("birth_dt", "enroll_dt")).drop("sex")


def distance_pairs(subjects: DataFrame, spec: DistanceSpec = GREEDY_SPEC,
                   later_control: bool = False) -> DataFrame:
    """Weighted Manhattan pairs within the exact keys and calipers; gaps are case minus
    control. With ``later_control`` only controls enrolled strictly after the case."""
    spec.validate(subjects.columns)
    if spec.transform:
        subjects = mt.transform_covariates(subjects, list(spec.variables), spec.transform)
    cases, ctrls = _sides(subjects)
    bands = [(f"c_{v}", f"k_{v}", c) for v, c in zip(spec.variables, spec.calipers)]
    keys = [(f"c_{k}", f"k_{k}") for k in spec.exact]
    if spec.limit is not None and all(spec.weights):
        # No variable can differ by more than the limit, whatever the others do, once its weight is taken out.
        weight = min(spec.weights) if spec.metric == "manhattan" else min(spec.weights) ** 0.5
        slack = 10.0 ** -spec.decimals if spec.decimals is not None else 0.0
        pairs = mt.grid_join(cases, ctrls, keys, [(f"c_{v}", f"k_{v}") for v in spec.variables], (spec.limit + slack) / weight)
        for a, b, most in bands:
            pairs = pairs.where(F.abs(F.col(a) - F.col(b)) <= most)
    elif bands:
        pairs = mt.band_join(cases, ctrls, keys, bands)
    else:
        cond = [cases[a] == ctrls[b] for a, b in keys]
        pairs = cases.join(ctrls, cond, "inner")
    dist = None
    for v, w in zip(spec.variables, spec.weights):
        d = F.col(f"c_{v}") - F.col(f"k_{v}")
        term = F.lit(float(w)) * (F.abs(d) if spec.metric == "manhattan" else d * d)
        dist = term if dist is None else dist + term
    if spec.metric == "euclidean":
        dist = F.sqrt(dist)
    dist = dist.cast("double") if spec.decimals is None else F.round(dist.cast("double"), spec.decimals)
    pairs = pairs.withColumn("distance", dist)
    if spec.limit is not None:
        pairs = pairs.where(F.col("distance") <= spec.limit)
    pairs = pairs.withColumn("time_gap", F.datediff("k_enroll_dt", "c_enroll_dt"))
    if later_control:
        pairs = pairs.where(F.col("time_gap") > 0)
    return pairs


def _pair_rows(pairs: DataFrame, *more: str) -> DataFrame:
    return pairs.select(
        F.col("c_member_id").alias("case_id"), F.col("k_member_id").alias("control_id"),
        "distance", (F.col("c_age") - F.col("k_age")).cast("int").alias("age_gap"),
        (F.col("c_band_tenure_yrs") - F.col("k_band_tenure_yrs")).alias("band_gap"),
        "time_gap", F.col("c_sex_norm").alias("sex"), F.col("c_role").alias("role"),
        F.col("c_department_id").alias("department_id"), *more)


def pair_distances(spark: SparkSession, table_dir: str) -> DataFrame:
    """All case-control pairs within sex, role and department, age within 3 years and
    band tenure within 0.5, with the weighted distance and the gaps."""
    p = _pair_rows(distance_pairs(greedy_subjects(spark, table_dir)))
    return p.select("case_id", "control_id", "distance", "age_gap", "band_gap")


def risk_set_pair_distances(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pair distances where the control enrolls strictly after the case."""
    p = _pair_rows(distance_pairs(greedy_subjects(spark, table_dir), later_control=True))
    return p.select("case_id", "control_id", "distance", "time_gap")


def check_control_supply(subjects: DataFrame, k: int) -> None:
    counts = subjects.agg(F.count_if(F.col("treatment_group") == 1).alias("cases"),
                          F.count_if(F.col("treatment_group") == 0).alias("controls")).first()
    if counts["controls"] < k * counts["cases"]:
        raise ValueError(f"{counts['controls']} controls cannot supply {k} per case for "
                         f"{counts['cases']} cases")


def greedy_matches(subjects: DataFrame, k: int = 2, spec: DistanceSpec = GREEDY_SPEC,
                   case_seed: int | None = None, control_seed: int | None = None, later_control: bool = False) -> DataFrame:
    """Greedy k:1 matches: cases in ascending ID take their nearest untaken control,
    ties to the smaller control ID, one round at a time. With a seed, cases (or the
    tied controls) are ordered by a seeded hash of their ID first, then by ID.
    With ``later_control`` only controls enrolled strictly after the case count."""
    from cohortlab.operators.tables import priority
    spec.validate(subjects.columns)
    check_control_supply(subjects, k)
    if spec.transform:
        subjects, spec = mt.transform_covariates(subjects, list(spec.variables), spec.transform), replace(spec, transform=None)
    case_order = F.col("case_id")
    if case_seed is not None:
        case_order = F.concat(priority("case_id", case_seed),
                              F.lpad(F.col("case_id").cast("string"), 20, "0"))
    pref = [F.col("distance"), F.col("control_id")]
    if control_seed is not None:
        pref = [F.col("distance"), priority("control_id", control_seed), F.col("control_id")]

    def from_pairs(some: DataFrame) -> DataFrame:
        edges = _pair_rows(distance_pairs(some, spec, later_control)).select("case_id", "control_id", "distance")
        return mt.greedy_assign(edges, "case_id", "control_id", k, case_order, pref)

    if case_seed is not None or control_seed is not None or spec.limit is not None or spec.metric != "manhattan" or not (spec.exact and spec.calipers):
        return from_pairs(subjects)

    def compare(case: dict, near: dict) -> tuple:
        gaps = [np.abs(case[v] - near[v]) for v in spec.variables]
        fits = np.logical_and.reduce([g <= most for g, most in zip(gaps, spec.calipers)])
        if later_control:
            fits &= near["_day"] > case["_day"]
        return fits, sum(w * g for w, g in zip(spec.weights, gaps))

    days = ["_day"] if later_control else []
    return mt.greedy_in_groups(subjects.withColumn("_day", F.unix_date("enroll_dt")), "member_id", "treatment_group", list(spec.exact),
                               (spec.variables[0], spec.calipers[0]), [*spec.variables[1:], *days], compare, k, from_pairs)


def risk_set_greedy_match(spark: SparkSession, table_dir: str, k: int = 2) -> DataFrame:
    """Greedy 2:1 risk-set matching: each case takes its nearest untaken control among
    those enrolled strictly after it, with the enrolment gap of every match."""
    subjects = greedy_subjects(spark, table_dir)
    chosen = match_detail(greedy_matches(subjects, k, later_control=True), subjects)
    return chosen.select("case_id", "control_id", "round", "distance", "time_gap")


def greedy_match(spark: SparkSession, table_dir: str) -> DataFrame:
    """Greedy 2:1 matching of treated to untreated members."""
    return greedy_matches(greedy_subjects(spark, table_dir)).select(
        "case_id", "control_id", "round", "distance")


def _matches_and_leftovers(spark: SparkSession, table_dir: str, name: str, subjects: DataFrame,
                           spec: DistanceSpec, **seeds: int) -> DataFrame:
    """Writes greedy 2:1 matches and the subjects left over; returns the matches."""
    path = job_table(spark, table_dir, f"{name}/matches")
    write_table(greedy_matches(subjects, 2, spec, **seeds).select("case_id", "control_id", "round", "distance"), path)
    matches = spark.read.parquet(path)
    write_table(unmatched(subjects, matches), job_table(spark, table_dir, f"{name}/unmatched"))
    return matches


def greedy_match_by_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Greedy 2:1 matching on pooled ranks of age and band tenure, each within a tenth of all subjects.

    Ranks depend on the order of values only, so a skewed covariate weighs no more than an even one.
    """
    subjects = greedy_subjects(spark, table_dir)
    tenth = subjects.count() / 10
    spec = DistanceSpec(calipers=(tenth, tenth), transform="rank")
    return _matches_and_leftovers(spark, table_dir, "greedy_match_by_rank", subjects, spec)


#: Order of cases and of equally near controls in the standardized match.
CASE_SEED, CONTROL_SEED = 87877, 987973
STANDARDIZED_SPEC = DistanceSpec(weights=(1.0, 1.0), calipers=(), metric="euclidean", transform="standardize", limit=0.5, decimals=6)


def greedy_match_standardized(spark: SparkSession, table_dir: str) -> DataFrame:
    """Greedy 2:1 matching in seeded random order, up to half a standard deviation over both covariates together."""
    return _matches_and_leftovers(spark, table_dir, "greedy_match_standardized", greedy_subjects(spark, table_dir),
                                  STANDARDIZED_SPEC, case_seed=CASE_SEED, control_seed=CONTROL_SEED)


def risk_set_draws(members: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` random controls for each case among those of its role who enrolled later; cases with none have a null ``control_id``.

    A role's controls are numbered by enrolment, so a case's risk set is a range of numbers. Draws are random
    numbers in that range, joined to the controls that have them; the sets themselves are never listed.
    """
    controls = members.where("treatment_group = 0").select("role", F.col("member_id").alias("control_id"), F.col("enroll_dt").alias("control_dt"))
    numbered = materialize(row_positions(controls, ["role"], ["control_dt", "control_id"], "number"))
    days = numbered.groupBy("role", F.col("control_dt").alias("enroll_dt")).agg(F.count("*").alias("n"))
    cases = members.where("treatment_group = 1").select("role", "enroll_dt", F.col("member_id").alias("case_id"))
    dates = days.union(cases.select("role", "enroll_dt", F.lit(0).cast("long"))).groupBy("role", "enroll_dt").agg(F.sum("n").alias("n"))
    upto = prefix_sums(dates, ["role"], ["enroll_dt"], ["n"]).select("role", "enroll_dt", F.col("cum_n").alias("passed"))
    total = days.groupBy("role").agg(F.sum("n").alias("total"))
    sets = cases.join(upto, ["role", "enroll_dt"]).join(total, "role", "left").withColumn("eligible", F.coalesce("total", F.lit(0)) - F.col("passed"))
    # A draw is a number among those not yet drawn; each earlier draw at or below it, smallest first, moves it up by one.
    places = F.array().cast("array<bigint>")
    for i in range(k):
        left = F.greatest(F.col("eligible") - i, F.lit(1))
        place = F.pmod(F.xxhash64("case_id", F.lit(seed), F.lit(i)), left)
        moved = F.aggregate(F.array_sort(places), place, lambda at, taken: at + (taken <= at).cast("long"))
        places = F.when(F.col("eligible") > i, F.array_append(places, moved)).otherwise(places)
    drawn = sets.select("role", "case_id", "enroll_dt", "eligible", "passed", F.posexplode_outer(places).alias("draw", "place"))
    drawn = drawn.withColumn("number", F.col("passed") + F.col("place") + 1)
    return drawn.join(numbered, ["role", "number"], "left").select(
        "case_id", "control_id", (F.col("draw") + 1).cast("int").alias("draw"), F.col("eligible").cast("long").alias("eligible"),
        F.datediff("control_dt", "enroll_dt").alias("time_gap"))


def risk_set_controls(spark: SparkSession, table_dir: str, seed: int = 1) -> DataFrame:
    """Two random controls for each treated member among the untreated ones of its role who enrolled later.

    Writes the cases without any such control; returns the draws.
    """
    members = read_table(spark, table_dir, "members", ["member_id", "treatment_group", "role", "enroll_dt"])
    drawn = materialize(risk_set_draws(members, 2, seed))
    write_table(drawn.where("control_id IS NULL").select("case_id"), job_table(spark, table_dir, "risk_set_controls/without_controls"))
    return drawn.where("control_id IS NOT NULL")


def match_detail(matches: DataFrame, subjects: DataFrame) -> DataFrame:
    """Both sides' values, differences (case minus control) and the enrolment gap."""
    s = subjects.select("member_id", "age", "band_tenure_yrs", "enroll_dt")
    c = s.select(*[F.col(x).alias(f"c_{x}") for x in s.columns])
    k = s.select(*[F.col(x).alias(f"k_{x}") for x in s.columns])
    j = (matches.join(c, matches["case_id"] == c["c_member_id"])
                .join(k, matches["control_id"] == k["k_member_id"]))
    return j.select(
        "case_id", "control_id", "round", "distance",
        F.col("c_age").alias("case_age"), F.col("k_age").alias("control_age"),
        F.col("c_band_tenure_yrs").alias("case_band"), F.col("k_band_tenure_yrs").alias("control_band"),
        (F.col("c_age") - F.col("k_age")).cast("int").alias("diff_age"),
        (F.col("c_band_tenure_yrs") - F.col("k_band_tenure_yrs")).alias("diff_band"),
        F.abs(F.col("c_age") - F.col("k_age")).cast("int").alias("absdiff_age"),
        F.abs(F.col("c_band_tenure_yrs") - F.col("k_band_tenure_yrs")).alias("absdiff_band"),
        F.datediff("k_enroll_dt", "c_enroll_dt").alias("time_gap"))


def greedy_match_detail(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every greedy match with both sides' age and band tenure and their differences."""
    subjects = greedy_subjects(spark, table_dir)
    return match_detail(greedy_matches(subjects), subjects)


def unmatched(subjects: DataFrame, matches: DataFrame) -> DataFrame:
    """Cases with no match (side 'case') and controls never used (side 'control')."""
    cases = subjects.where(F.col("treatment_group") == 1).select("member_id").join(
        matches.select(F.col("case_id").alias("member_id")), "member_id", "left_anti")
    ctrls = subjects.where(F.col("treatment_group") == 0).select("member_id").join(
        matches.select(F.col("control_id").alias("member_id")), "member_id", "left_anti")
    return cases.withColumn("side", F.lit("case")).unionByName(
        ctrls.withColumn("side", F.lit("control")))


def unmatched_subjects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cases left without a greedy match and controls never used."""
    subjects = greedy_subjects(spark, table_dir)
    return unmatched(subjects, greedy_matches(subjects))


PROPENSITY_COVARIATES = ["age", "male", *TENURES]


def propensity_match_study(spark: SparkSession, table_dir: str, caliper: float = 0.2) -> DataFrame:
    """Match treated members to untreated ones that were as likely to be treated.

    A ridge logistic model gives each member's log odds of treatment. Treated members take the nearest free control of their
    role and department, at most ``caliper`` standard deviations of the score away. Writes the model and
    the covariates' means for each group before and after matching.
    """
    members = read_table(spark, table_dir, "members", ["member_id", "treatment_group", "role", "department_id", "sex", "birth_dt", "enroll_dt", *TENURES],
                         F.col("treatment_group").isin(0, 1))
    members = members.withColumns({"sex": upper_trim("sex"), "age": whole_years("birth_dt", "enroll_dt").cast("double")}).where(
        F.col("sex").isin("M", "F")).dropna(subset=["birth_dt", *TENURES])
    members = members.withColumns({"male": (F.col("sex") == "M").cast("double"), **{t: F.col(t).cast("double") for t in TENURES}})
    rows = materialize(members.select("member_id", "treatment_group", "role", "department_id", *PROPENSITY_COVARIATES,
                                      F.array(*PROPENSITY_COVARIATES).alias("features")))
    model = fit_logistic(rows, 1.0, len(PROPENSITY_COVARIATES), label="treatment_group")
    model.feature_names = PROPENSITY_COVARIATES
    save_logistic(spark, model, job_table(spark, table_dir, "propensity_match_study/model"))
    scored = materialize(rows.withColumn("score", linear_score(model.weights, "features")).drop("features"))
    spread = scored.agg(F.stddev_samp("score")).first()[0] or 0.0
    pairs = mt.nearest_free_controls(scored, "member_id", "treatment_group", "score", ["role", "department_id"], caliper * spread)
    both = pairs.select(F.col("case_id").alias("member_id"), F.col("control_id").alias("match_id")).union(pairs.select("control_id", "case_id"))
    path = job_table(spark, table_dir, "propensity_match_study/members")
    write_table(scored.join(both, "member_id", "left"), path)
    matched = spark.read.parquet(path)
    means = [F.avg(c).alias(c) for c in PROPENSITY_COVARIATES]
    before, after = (part.groupBy("treatment_group").agg(F.count("*").alias("members"), *means).withColumn("matched", F.lit(flag))
                     for part, flag in ((matched, False), (matched.where("match_id IS NOT NULL"), True)))
    write_table(before.unionByName(after), job_table(spark, table_dir, "propensity_match_study/balance"))
    return matched.select("member_id", F.col("treatment_group").cast("int").alias("treatment_group"), "score", "match_id")


QUARTILES = {"p25": Fraction(1, 4), "median": Fraction(1, 2), "p75": Fraction(3, 4)}
ROUND_VARIABLES = ["distance", "diff_age", "diff_band", "absdiff_age", "absdiff_band"]


def summary_by_round(detail: DataFrame) -> DataFrame:
    d = profile.describe(detail.select("round", *ROUND_VARIABLES), ["round"], ROUND_VARIABLES,
                         QUARTILES)
    return d.select("round", "variable", "n", "mean", "min", "p25", "median", "p75", "max")


def match_summary_by_round(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distribution of distance and covariate differences for each greedy round."""
    subjects = greedy_subjects(spark, table_dir)
    return summary_by_round(match_detail(greedy_matches(subjects), subjects))


def summary_by_case(detail: DataFrame) -> DataFrame:
    per_case = detail.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_controls"),
        (F.first("case_age") - F.avg("control_age")).alias("age_diff"),
        (F.first("case_band") - F.avg("control_band")).alias("band_diff"))
    cols = ["n_controls", "age_diff", "band_diff"]
    d = profile.describe(per_case.withColumn("_all", F.lit(1)).select("_all", *cols), ["_all"],
                         cols, {"median": Fraction(1, 2)})
    return d.select("variable", "n", "mean", "min", "median", "max")


def match_summary_by_case(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each matched case against its controls' mean, summarized across cases."""
    subjects = greedy_subjects(spark, table_dir)
    return summary_by_case(match_detail(greedy_matches(subjects), subjects))


def greedy_match_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Greedy 2:1 matching with validation, detail, leftovers and summaries written."""
    subjects = greedy_subjects(spark, table_dir)
    GREEDY_SPEC.validate(subjects.columns)
    path = job_table(spark, table_dir, "greedy_match/matches")
    cases, ctrls = _sides(subjects)
    pairs = greedy_matches(subjects).join(cases, F.col("case_id") == F.col("c_member_id")).join(ctrls, F.col("control_id") == F.col("k_member_id"))
    write_table(_pair_rows(pairs.withColumn("time_gap", F.datediff("k_enroll_dt", "c_enroll_dt")), "round"), path)
    matches = spark.read.parquet(path)
    write_table(match_detail(matches, subjects), job_table(spark, table_dir, "greedy_match/detail"))
    detail = spark.read.parquet(job_table(spark, table_dir, "greedy_match/detail"))
    write_table(unmatched(subjects, matches), job_table(spark, table_dir, "greedy_match/unmatched"))
    write_table(summary_by_round(detail), job_table(spark, table_dir, "greedy_match/by_round"))
    write_table(summary_by_case(detail), job_table(spark, table_dir, "greedy_match/by_case"))
    return matches.select("case_id", "control_id", "round", "distance")


BLOCK = ["sex", "role", "department_id"]


def optimal_assignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """1-2 controls per case, floor(1.5 n) pairs per block, least total distance."""
    edges = _pair_rows(distance_pairs(greedy_subjects(spark, table_dir)))
    return mt.optimal_match(edges, "case_id", "control_id", "distance", BLOCK, 1, 2,
                            total_ratio=1.5)


def optimal_match(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chosen pairs of the variable-ratio optimal match; blocks without a feasible
    assignment are written to a report table."""
    path = job_table(spark, table_dir, "optimal_match/assignment")
    write_table(optimal_assignment(spark, table_dir), path)
    assign = spark.read.parquet(path)
    write_table(assign.where(~F.col("feasible")).select(*BLOCK, "cases", "pairs"),
                job_table(spark, table_dir, "optimal_match/infeasible_blocks"))
    return assign.where(F.col("feasible")).select("case_id", "control_id", "distance")


def optimal_match_fixed_total(spark: SparkSession, table_dir: str) -> DataFrame:
    """Optimal matching of 1-2 controls with 1.2 pairs for each matchable case over all blocks together.

    Writes the cases left without a control, and the numbers of cases and pairs with their total distance.
    """
    subjects = greedy_subjects(spark, table_dir)
    path = job_table(spark, table_dir, "optimal_match_fixed_total/pairs")
    write_table(mt.optimal_match_overall(_pair_rows(distance_pairs(subjects)), "case_id", "control_id", "distance", BLOCK, 2, 1.2), path)
    pairs = spark.read.parquet(path)
    write_table(unmatched(subjects, pairs).where("side = 'case'").select("member_id"),
                job_table(spark, table_dir, "optimal_match_fixed_total/unmatched_cases"))
    write_table(pairs.agg(F.count_distinct("case_id").alias("cases"), F.count("*").alias("pairs"), F.sum("distance").alias("total_distance")),
                job_table(spark, table_dir, "optimal_match_fixed_total/totals"))
    return pairs.select("case_id", "control_id", "distance")


def block_costs(assign: DataFrame) -> DataFrame:
    per = assign.where(F.col("feasible")).groupBy(*BLOCK).agg(
        F.first("cases").alias("cases"), F.first("pairs").alias("pairs"),
        F.first("total_distance").alias("total_distance"))
    total = per.agg(F.sum("cases").alias("cases"), F.sum("pairs").alias("pairs"),
                    F.sum("total_distance").alias("total_distance")).select(
        *[F.lit(None).cast("string").alias(b) for b in BLOCK], "cases", "pairs", "total_distance")
    return per.unionByName(total).select(
        *BLOCK, F.col("cases").cast("long"), F.col("pairs").cast("long"),
        F.col("total_distance").cast("double"))


def optimal_match_cost(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cases, pairs and minimum total distance per block, with a grand total row."""
    return block_costs(optimal_assignment(spark, table_dir))


def optimal_match_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Optimal variable-ratio matching: writes the chosen pairs and the infeasible
    blocks; returns the cost per block with a grand total."""
    path = job_table(spark, table_dir, "optimal_match/assignment")
    write_table(optimal_assignment(spark, table_dir), path)
    assign = spark.read.parquet(path)
    write_table(assign.where(F.col("feasible")).select("case_id", "control_id", "distance", *BLOCK),
                job_table(spark, table_dir, "optimal_match/pairs"))
    write_table(assign.where(~F.col("feasible")).select(*BLOCK, "cases", "pairs"),
                job_table(spark, table_dir, "optimal_match/infeasible_blocks"))
    return block_costs(assign)


# --------------------------------------------------------------------------- reference SQL
# Plain-SQL statements of the matching jobs that SQL can state, for testing.

MEMBERS_EXACT_STRATA_SQL = """
WITH m AS (SELECT member_id, treatment_group, role, upper(trim(sex)) AS sx, occupation_cd FROM members
           WHERE treatment_group IN (0, 1)),
q AS (SELECT *, least(count(*) FILTER (WHERE treatment_group = 0) OVER w,
                      count(*) FILTER (WHERE treatment_group = 1) OVER w) AS q
      FROM m WINDOW w AS (PARTITION BY role, sx, occupation_cd))
SELECT member_id, treatment_group, CAST(q AS BIGINT) AS n_kept FROM q WHERE q > 0
QUALIFY row_number() OVER (PARTITION BY role, sx, occupation_cd, treatment_group ORDER BY member_id) <= q
"""


def _caliper_pairs_sql(caliper: float, same_location: bool = False) -> str:
    loc = "AND c.work_location = k.work_location" if same_location else ""
    return f"""
SELECT c.member_id AS case_id, k.member_id AS control_id, c.employee_id AS case_emp,
       k.employee_id AS control_emp,
       CASE WHEN c.work_location IS NOT DISTINCT FROM k.work_location THEN 1 ELSE 0 END AS prefer,
       coalesce(abs(c.role_tenure_yrs - k.role_tenure_yrs), 0) + coalesce(abs(c.band_tenure_yrs - k.band_tenure_yrs), 0)
         + coalesce(abs(c.dept_tenure_yrs - k.dept_tenure_yrs), 0) AS distance
FROM members c JOIN members k
  ON c.treatment_group = 1 AND k.treatment_group = 0 AND c.role = k.role
 AND c.manager_hierarchy_5 = k.manager_hierarchy_5 {loc}
 AND abs(c.role_tenure_yrs - k.role_tenure_yrs) <= {caliper}
 AND abs(c.band_tenure_yrs - k.band_tenure_yrs) <= {caliper}
"""


CALIPER_CANDIDATE_PAIRS_SQL = f"""
SELECT case_id, control_id, CAST(prefer AS INTEGER) AS prefer, distance,
       CAST(count(*) OVER (PARTITION BY case_id) AS BIGINT) AS num_controls
FROM ({_caliper_pairs_sql(0.5)})
"""

NEAREST_CONTROL_PER_CASE_SQL = f"""
SELECT case_id, control_id, distance FROM ({_caliper_pairs_sql(0.3, True)})
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY distance, control_id) = 1
"""

OVERRIDDEN_PAIRS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (override_id) override_id, case_employee_id, control_employee_id,
                  lower(trim(action)) AS action FROM match_overrides),
ex AS (SELECT DISTINCT control_employee_id AS emp FROM o
       WHERE action = 'exclude' AND control_employee_id IS NOT NULL),
cal AS (SELECT p.*, 'caliper' AS source FROM ({_caliper_pairs_sql(0.5)}) p
        WHERE p.control_emp NOT IN (SELECT emp FROM ex)),
inc AS (SELECT DISTINCT c.member_id AS case_id, k.member_id AS control_id, c.employee_id AS case_emp,
               k.employee_id AS control_emp,
               CASE WHEN c.work_location IS NOT DISTINCT FROM k.work_location THEN 1 ELSE 0 END AS prefer,
               coalesce(abs(c.role_tenure_yrs - k.role_tenure_yrs), 0)
                 + coalesce(abs(c.band_tenure_yrs - k.band_tenure_yrs), 0)
                 + coalesce(abs(c.dept_tenure_yrs - k.dept_tenure_yrs), 0) AS distance,
               'include' AS source
        FROM o JOIN members c ON o.case_employee_id = c.employee_id AND c.treatment_group = 1
               JOIN members k ON o.control_employee_id = k.employee_id AND k.treatment_group = 0
        WHERE o.action = 'include' AND k.employee_id NOT IN (SELECT emp FROM ex)
          AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.case_emp = c.employee_id
                                              AND cal.control_emp = k.employee_id))
SELECT * FROM cal UNION ALL SELECT * FROM inc
"""

OVERRIDE_MATCHES_SQL = f"""
SELECT case_emp AS case_employee_id, control_emp AS control_employee_id, source
FROM ({OVERRIDDEN_PAIRS_SQL})
"""

CALIPER_TOP3_PAIRS_SQL = f"""
SELECT case_emp AS case_employee_id, control_emp AS control_employee_id,
       CAST(row_number() OVER (PARTITION BY case_emp ORDER BY prefer DESC, distance, control_emp) AS INTEGER)
         AS rank, CAST(prefer AS INTEGER) AS prefer, distance
FROM ({OVERRIDDEN_PAIRS_SQL}) QUALIFY rank <= 3
"""

MATCH_ROSTER_SQL = f"""
WITH p AS ({CALIPER_TOP3_PAIRS_SQL}),
g AS (SELECT case_employee_id, CAST(dense_rank() OVER (ORDER BY case_employee_id) AS INTEGER) AS match_grp
      FROM (SELECT DISTINCT case_employee_id FROM p))
SELECT case_employee_id AS employee_id, match_grp, 0 AS match_seq FROM g
UNION ALL
SELECT p.control_employee_id, g.match_grp, p.rank FROM p JOIN g USING (case_employee_id)
"""

MATCH_AUDIT_SQL = f"""
WITH p AS ({CALIPER_TOP3_PAIRS_SQL})
SELECT CAST((SELECT count(*) FROM p) AS BIGINT) AS pairs,
       CAST((SELECT count(DISTINCT case_employee_id) FROM p) AS BIGINT) AS cases,
       CAST((SELECT count(DISTINCT control_employee_id) FROM p) AS BIGINT) AS controls,
       CAST((SELECT count(*) FROM (SELECT control_employee_id FROM p GROUP BY 1 HAVING count(*) > 1))
            AS BIGINT) AS reused_controls,
       CAST((SELECT count(DISTINCT e) FROM (SELECT case_employee_id AS e FROM p
                                            UNION ALL SELECT control_employee_id FROM p)) AS BIGINT) AS cohort,
       CAST((SELECT count(*) FROM members WHERE treatment_group = 1
             AND employee_id NOT IN (SELECT case_employee_id FROM p)) AS BIGINT) AS unmatched_cases
"""

DISTANCE_SUBJECTS_SQL = """
SELECT member_id, treatment_group, upper(trim(sex)) AS sx, role, department_id, band_tenure_yrs, enroll_dt,
       year(enroll_dt) - year(birth_dt)
         - CASE WHEN month(enroll_dt) < month(birth_dt)
                  OR (month(enroll_dt) = month(birth_dt) AND day(enroll_dt) < day(birth_dt))
                THEN 1 ELSE 0 END AS age
FROM members
WHERE treatment_group IN (0, 1) AND upper(trim(sex)) IN ('M', 'F') AND birth_dt IS NOT NULL
  AND band_tenure_yrs IS NOT NULL
"""

DISTANCE_PAIRS_SQL = f"""
WITH s AS ({DISTANCE_SUBJECTS_SQL})
SELECT c.member_id AS case_id, k.member_id AS control_id,
       2 * abs(c.age - k.age) + 1 * abs(c.band_tenure_yrs - k.band_tenure_yrs) AS distance,
       CAST(c.age - k.age AS INTEGER) AS age_gap, c.band_tenure_yrs - k.band_tenure_yrs AS band_gap,
       CAST(date_diff('day', c.enroll_dt, k.enroll_dt) AS INTEGER) AS time_gap
FROM s c JOIN s k ON c.treatment_group = 1 AND k.treatment_group = 0 AND c.sx = k.sx
 AND c.role = k.role AND c.department_id = k.department_id AND abs(c.age - k.age) <= 3
 AND abs(c.band_tenure_yrs - k.band_tenure_yrs) <= 0.5
"""

PAIR_DISTANCES_SQL = f"SELECT case_id, control_id, distance, age_gap, band_gap FROM ({DISTANCE_PAIRS_SQL})"

RISK_SET_PAIRS_SQL = (f"SELECT case_id, control_id, distance, time_gap FROM ({DISTANCE_PAIRS_SQL}) "
                      "WHERE time_gap > 0")
