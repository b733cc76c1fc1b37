"""Record-level matching inside matched sets of employees.

The roster of the 1:3 caliper match gives each employee a set and a position
(0 for the case, 1-3 for its controls). Each case's claim records are paired
with similar records of the controls in its set, contested control records are
awarded by repeated ranking, and the arms are balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import claims as cl
from cohortlab.operators import matching as mt
from cohortlab.plans.common import (
    RECORD_SOURCE_COLUMNS, clean_records, prepared_current_claims, study_lines,
)
from cohortlab.plans.member_matching import caliper_match_pairs, roster
from cohortlab.session import job_table, materialize
from cohortlab.sources.tables import write_table

AGE_LIMIT = 5
DAY_LIMIT = 10
DAYS_PER_AGE_YEAR = 5.0


def study_roster(spark: SparkSession, table_dir: str) -> DataFrame:
    pairs = caliper_match_pairs(spark, table_dir).select(
        F.col("c_employee_id").alias("case_employee_id"),
        F.col("k_employee_id").alias("control_employee_id"), "rank")
    return roster(pairs)


def roster_records(spark: SparkSession, table_dir: str, extra: list[str] | None = None
                   ) -> DataFrame:
    """Study-period claim records of rostered employees, once per set of the employee."""
    extra = extra or []
    lines = study_lines(spark, table_dir, ["line_id", *RECORD_SOURCE_COLUMNS, *extra])
    recs = clean_records(lines, extra)
    ros = materialize(study_roster(spark, table_dir))
    return materialize(recs.join(ros, recs["cdp_emp_id"] == ros["employee_id"]).drop("employee_id"))


def candidates_from(records: DataFrame) -> DataFrame:
    """Case records paired with control records of the same set, diagnosis and sex,
    within the age and date limits; distance = days / 5 + age gap."""
    cols = ["match_grp", "match_seq", "line_id", "diagnosis_code", "member_sex", "customer_age",
            "paid_date", "period"]
    cases = records.where(F.col("match_seq") == 0).select(*[F.col(c).alias(f"c_{c}") for c in cols])
    ctrls = records.where(F.col("match_seq").between(1, 3)).select(
        *[F.col(c).alias(f"k_{c}") for c in cols])
    pairs = mt.band_join(
        cases, ctrls,
        [("c_match_grp", "k_match_grp"), ("c_diagnosis_code", "k_diagnosis_code"),
         ("c_member_sex", "k_member_sex")],
        [("c_paid_date", "k_paid_date", DAY_LIMIT), ("c_customer_age", "k_customer_age", AGE_LIMIT)])
    days = F.abs(F.datediff("c_paid_date", "k_paid_date"))
    age = F.abs(F.col("c_customer_age") - F.col("k_customer_age"))
    return pairs.select(
        F.col("c_match_grp").alias("match_grp"), F.col("c_line_id").alias("case_line_id"),
        F.col("k_line_id").alias("control_line_id"), F.col("k_match_seq").cast("int").alias("arm"),
        F.col("c_period").alias("period"),
        (days / DAYS_PER_AGE_YEAR + age).cast("double").alias("distance"))


def record_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidate pairs of case and control claim records within each matched set."""
    return candidates_from(roster_records(spark, table_dir))


def record_arm_quota(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidates of case records present in all three arms, ranked against the quota."""
    q = mt.arm_quota(record_candidates(spark, table_dir), "match_grp", "case_line_id",
                     "control_line_id", "arm")
    return q.select("match_grp", "case_line_id", "control_line_id", "arm", "distance", "quota",
                    "rank", "surplus")


def resolve_shared_controls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs left after awarding contested control records until nothing changes."""
    res = mt.resolve_shared_controls(record_candidates(spark, table_dir), "match_grp",
                                     "case_line_id", "control_line_id", "arm")
    return res.select("match_grp", "case_line_id", "control_line_id", "arm", "distance", "quota",
                      "rank", "surplus")


def report(cands: DataFrame) -> DataFrame:
    per = cands.groupBy("period", "match_grp", "arm").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("case_line_id").alias("case_records"),
        F.count_distinct("control_line_id").alias("control_records"))
    per_period = cands.groupBy("period").agg(
        F.count_distinct("case_line_id").alias("period_case_records"))
    return per.join(F.broadcast(per_period), "period").select(
        "period", "match_grp", "arm", *[F.col(c).cast("long") for c in
                                        ("pairs", "case_records", "control_records",
                                         "period_case_records")])


def record_match_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Candidate pairs by period, set and arm, with distinct case records per period."""
    return report(record_candidates(spark, table_dir))


def finalize(pairs: DataFrame) -> DataFrame:
    """Drops surplus pairs, keeps each control record's best remaining pair, re-applies
    the arm quota and drops surplus again; finally drops case records claimed by
    more than one set."""
    base = pairs.where(~F.col("surplus")).select(
        "match_grp", "case_line_id", "control_line_id", "arm", "distance")
    best = base.groupBy("match_grp", "control_line_id", "arm").agg(
        F.min(F.struct("distance", "case_line_id")).alias("_b")).select(
        "match_grp", "control_line_id", "arm", F.col("_b.distance").alias("distance"),
        F.col("_b.case_line_id").alias("case_line_id"))
    q = mt.arm_quota(best, "match_grp", "case_line_id", "control_line_id", "arm")
    kept = q.where(~F.col("surplus"))
    owners = kept.groupBy("case_line_id").agg(F.count_distinct("match_grp").alias("_owners"))
    return kept.join(owners.where(F.col("_owners") == 1).select("case_line_id"), "case_line_id")


def record_match_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Record matching end to end: candidates, award passes, final balancing.

    Writes the candidates, the resolved pairs and the final matches; returns the
    final matches (one use per control record, equal arms per case record).
    """
    cpath = job_table(spark, table_dir, "record_match/candidates")
    write_table(record_candidates(spark, table_dir), cpath)
    cands = spark.read.parquet(cpath)
    write_table(report(cands), job_table(spark, table_dir, "record_match/report"))
    resolved = mt.resolve_shared_controls(cands, "match_grp", "case_line_id", "control_line_id",
                                          "arm")
    rpath = job_table(spark, table_dir, "record_match/resolved")
    write_table(resolved, rpath)
    final = finalize(spark.read.parquet(rpath))
    fpath = job_table(spark, table_dir, "record_match/final")
    write_table(final, fpath)
    return spark.read.parquet(fpath).select(
        "match_grp", "case_line_id", "control_line_id", "arm", "distance", "quota", "rank")


def matched_set_paid_amounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Medical lines, paid amount and denied lines per set, position and period."""
    recs = roster_records(spark, table_dir, ["paid_amt", "paid_denied"])
    return recs.groupBy("match_grp", "match_seq", "period").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("paid_amt").cast("double").alias("paid"),
        F.count_if(F.col("paid_denied") == "D").alias("denied_lines")).select(
        F.col("match_grp").cast("int"), F.col("match_seq").cast("int"), "period",
        F.col("lines").cast("long"), "paid", F.col("denied_lines").cast("long"))


def paid_changes(roster_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Change in paid amount from the pre to the post period for each matched set, and a row over all sets.

    A member's change counts records without an amount, and members without records, as 0. ``net_change`` is the
    case's change less the mean of its controls; the last row tests its mean over the sets against 0.
    """
    amount = F.coalesce(F.col("paid_amt").cast("double"), F.lit(0.0))
    signed = F.when(F.col("period") == "post", amount).when(F.col("period") == "pre", -amount).otherwise(0.0)
    change = records.groupBy("match_grp", "match_seq").agg(F.sum(signed).alias("change"))
    each = roster_rows.select("match_grp", "match_seq").join(change, ["match_grp", "match_seq"], "left").fillna(0.0, ["change"])
    case = F.col("match_seq") == 0
    sets = each.groupBy("match_grp").agg(
        F.count_if(~case).alias("controls"), F.sum(F.when(case, F.col("change"))).alias("case_change"),
        F.avg(F.when(~case, F.col("change"))).alias("control_change"))
    return sets.withColumn("net_change", F.col("case_change") - F.col("control_change"))


def paid_change_study(spark: SparkSession, table_dir: str) -> DataFrame:
    """Did paid amounts of treated employees change otherwise than those of their matched controls?

    Writes the changes of each set; returns them with a row (null ``match_grp``) of means over sets and their t statistic.
    """
    changes = paid_changes(study_roster(spark, table_dir), roster_records(spark, table_dir, ["paid_amt"]))
    path = job_table(spark, table_dir, "paid_change_study/sets")
    write_table(changes.withColumn("match_grp", F.col("match_grp").cast("int")), path)
    sets = spark.read.parquet(path)
    spread = F.stddev_samp("net_change")
    overall = sets.agg(
        F.count("*").alias("_sets"), F.sum("controls").alias("controls"), *[F.avg(c).alias(c) for c in ("case_change", "control_change", "net_change")],
        F.when(spread > 0, F.avg("net_change") / (spread / F.sqrt(F.count("*")))).alias("t_stat")).where("_sets > 0").drop("_sets")
    return sets.unionByName(overall, allowMissingColumns=True).select(
        "match_grp", "controls", "case_change", "control_change", "net_change", "t_stat")


def matched_cohort_claim_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Disability claim counts, approval rate and annual pay of treated members and
    their matched controls."""
    from cohortlab.plans.member_matching import matched_cohort
    cohort = matched_cohort(spark, table_dir).select("member_id", "treatment_group")
    claims = prepared_current_claims(spark, table_dir).select(
        "member_id", "claim_number", "approved", cl.annual_pay().alias("annual_pay"))
    per_member = claims.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_claims"), F.count_if(F.col("approved") == 1).alias("_approved"),
        F.sum("annual_pay").alias("_pay"))
    j = cohort.join(per_member, "member_id", "left")
    out = j.groupBy("treatment_group").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.coalesce(F.col("_claims"), F.lit(0)) > 0).alias("members_with_claims"),
        F.coalesce(F.sum("_claims"), F.lit(0)).alias("claims"),
        F.sum("_approved").alias("_approved"), F.sum("_pay").alias("_pay"))
    return out.select(
        "treatment_group", F.col("members").cast("long"), F.col("members_with_claims").cast("long"),
        F.col("claims").cast("long"),
        (F.col("claims") / F.col("members")).cast("double").alias("claims_per_member"),
        F.try_divide(F.col("_approved").cast("double"), F.col("claims").cast("double")).alias(
            "approved_rate"),
        F.try_divide(F.col("_pay"), F.col("claims").cast("double")).alias("mean_annual_pay"))


# --------------------------------------------------------------------------- reference SQL
# Plain-SQL statements of the record jobs that SQL can state, for testing.

def _sql_parts():
    from cohortlab.plans.claim_studies import ANNUAL_PAY_AND_AGE_SQL, CLAIM_METRICS_SQL
    from cohortlab.plans.member_matching import CALIPER_TOP3_PAIRS_SQL, MATCH_ROSTER_SQL
    from cohortlab.plans.profiling import STUDY_PERIOD_SQL
    return (ANNUAL_PAY_AND_AGE_SQL, CLAIM_METRICS_SQL, CALIPER_TOP3_PAIRS_SQL, MATCH_ROSTER_SQL,
            STUDY_PERIOD_SQL)


_PAY, _METRICS, _PAIRS, _ROSTER, _PERIOD = _sql_parts()

ROSTER_RECORDS_SQL = f"""
WITH ros AS ({_ROSTER}),
l AS (SELECT DISTINCT ON (line_id) * FROM claim_lines),
r AS (SELECT line_id, trim(cdp_emp_id) AS emp, upper(trim(diagnosis_code)) AS diag,
             upper(trim(member_sex)) AS sex, customer_age AS age, paid_date, {_PERIOD} AS period,
             paid_amt, paid_denied FROM l)
SELECT r.*, ros.match_grp, ros.match_seq FROM r JOIN ros ON r.emp = ros.employee_id
WHERE period IS NOT NULL AND diag IS NOT NULL AND diag <> '' AND diag <> '0'
"""

RECORD_CANDIDATES_SQL = f"""
WITH rec AS ({ROSTER_RECORDS_SQL})
SELECT c.match_grp, c.line_id AS case_line_id, k.line_id AS control_line_id,
       CAST(k.match_seq AS INTEGER) AS arm, c.period,
       abs(date_diff('day', c.paid_date, k.paid_date)) / 5.0 + abs(c.age - k.age) AS distance
FROM rec c JOIN rec k ON c.match_seq = 0 AND k.match_seq BETWEEN 1 AND 3 AND c.match_grp = k.match_grp
 AND c.diag = k.diag AND c.sex = k.sex AND abs(c.age - k.age) <= 5
 AND abs(date_diff('day', c.paid_date, k.paid_date)) <= 10
"""

RECORD_ARM_QUOTA_SQL = f"""
WITH cand AS ({RECORD_CANDIDATES_SQL}),
q AS (SELECT match_grp, case_line_id,
             least(count(*) FILTER (WHERE arm = 1), count(*) FILTER (WHERE arm = 2),
                   count(*) FILTER (WHERE arm = 3)) AS quota
      FROM cand GROUP BY 1, 2
      HAVING count(*) FILTER (WHERE arm = 1) > 0 AND count(*) FILTER (WHERE arm = 2) > 0
         AND count(*) FILTER (WHERE arm = 3) > 0),
r AS (SELECT c.match_grp, c.case_line_id, c.control_line_id, c.arm, c.distance,
             CAST(q.quota AS BIGINT) AS quota,
             CAST(row_number() OVER (PARTITION BY c.match_grp, c.case_line_id, c.arm
                                     ORDER BY c.distance, c.control_line_id) AS INTEGER) AS rank
      FROM cand c JOIN q USING (match_grp, case_line_id))
SELECT *, rank > quota AS surplus FROM r
"""

RECORD_MATCH_REPORT_SQL = f"""
WITH cand AS ({RECORD_CANDIDATES_SQL}),
pp AS (SELECT period, count(DISTINCT case_line_id) AS period_case_records FROM cand GROUP BY 1)
SELECT period, match_grp, arm, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(DISTINCT case_line_id) AS BIGINT) AS case_records,
       CAST(count(DISTINCT control_line_id) AS BIGINT) AS control_records,
       CAST(any_value(pp.period_case_records) AS BIGINT) AS period_case_records
FROM cand JOIN pp USING (period) GROUP BY period, match_grp, arm
"""

SET_PAID_AMOUNTS_SQL = f"""
SELECT CAST(match_grp AS INTEGER) AS match_grp, CAST(match_seq AS INTEGER) AS match_seq, period,
       CAST(count(*) AS BIGINT) AS lines, sum(paid_amt) AS paid,
       CAST(count(*) FILTER (WHERE paid_denied = 'D') AS BIGINT) AS denied_lines
FROM ({ROSTER_RECORDS_SQL}) GROUP BY 1, 2, 3
"""

PAID_CHANGES_SQL = f"""
WITH ros AS ({_ROSTER}),
c AS (SELECT match_grp, match_seq, sum(CASE period WHEN 'post' THEN 1 ELSE -1 END * coalesce(paid_amt, 0)) AS ch
      FROM ({ROSTER_RECORDS_SQL}) GROUP BY ALL),
m AS (SELECT match_grp, match_seq, coalesce(ch, 0) AS ch FROM ros LEFT JOIN c USING (match_grp, match_seq)),
s AS (SELECT match_grp, count(*) FILTER (WHERE match_seq > 0) AS controls, sum(ch) FILTER (WHERE match_seq = 0) AS a,
             avg(ch) FILTER (WHERE match_seq > 0) AS b FROM m GROUP BY match_grp)
SELECT CAST(match_grp AS INTEGER) AS match_grp, CAST(controls AS BIGINT) AS controls, CAST(a AS DOUBLE) AS case_change,
       CAST(b AS DOUBLE) AS control_change, CAST(a - b AS DOUBLE) AS net_change, CAST(NULL AS DOUBLE) AS t_stat FROM s
UNION ALL
SELECT NULL, CAST(sum(controls) AS BIGINT), avg(a), avg(b), avg(a - b),
       CASE WHEN count(*) > 1 AND stddev_samp(a - b) > 0 THEN avg(a - b) / (stddev_samp(a - b) / sqrt(count(*))) END
FROM s HAVING count(*) > 0
"""

COHORT_CLAIM_OUTCOMES_SQL = f"""
WITH p AS ({_PAIRS}),
ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p),
coh AS (SELECT member_id, treatment_group FROM members WHERE employee_id IN (SELECT e FROM ids)),
cl AS (SELECT m.member_id, m.claim_number, m.approved, pay.annual_pay
       FROM ({_METRICS}) m JOIN ({_PAY}) pay USING (claim_number)),
j AS (SELECT coh.member_id, coh.treatment_group, cl.claim_number, cl.approved, cl.annual_pay
      FROM coh LEFT JOIN cl USING (member_id))
SELECT treatment_group, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       CAST(count(DISTINCT member_id) FILTER (WHERE claim_number IS NOT NULL) AS BIGINT) AS members_with_claims,
       CAST(count(claim_number) AS BIGINT) AS claims,
       count(claim_number) / count(DISTINCT member_id) AS claims_per_member,
       CASE WHEN count(claim_number) > 0
            THEN count(*) FILTER (WHERE approved = 1) / count(claim_number) END AS approved_rate,
       avg(annual_pay) AS mean_annual_pay
FROM j GROUP BY treatment_group
"""
