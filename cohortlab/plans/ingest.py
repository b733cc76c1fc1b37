"""Validated ingest of the members table: codes normalized, subjects fit for
matching split from rows that are not, each with the first reason it fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import whole_years
from cohortlab.session import job_table
from cohortlab.sources.tables import read_table, write_table

TENURES = ["role_tenure_yrs", "band_tenure_yrs", "dept_tenure_yrs"]


def validate_members(members: DataFrame) -> DataFrame:
    """Adds sex_norm, group_norm, age (completed years at enrolment), valid and reason."""
    sex = F.upper(F.trim("sex"))
    sex_norm = F.when(sex.isin("M", "F"), sex)
    age = whole_years("birth_dt", "enroll_dt")
    tenure_ok = None
    for t in TENURES:
        ok = F.col(t).isNotNull() & (F.col(t) >= 0)
        tenure_ok = ok if tenure_ok is None else tenure_ok & ok
    treat_ok = F.coalesce(F.col("treatment_group").isin(0, 1), F.lit(False))
    reason = (F.when(~treat_ok, "treatment").when(sex_norm.isNull(), "sex")
               .when(age.isNull(), "age").when(~tenure_ok, "tenure"))
    return members.select(
        "*", sex_norm.alias("sex_norm"), F.lower(F.trim("study_group")).alias("group_norm"),
        age.alias("age"), reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def members_ingest_validated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members read against the declared schema, validated; valid rows written to the
    clean subjects table and the rest, with their reason, to a quarantine table."""
    checked = validate_members(read_table(spark, table_dir, "members"))
    path = job_table(spark, table_dir, "members/validated")
    write_table(checked, path)
    stored = spark.read.parquet(path)
    write_table(stored.where(F.col("valid")).drop("reason"), job_table(spark, table_dir, "members/subjects"))
    write_table(stored.where(~F.col("valid")), job_table(spark, table_dir, "members/quarantine"))
    return stored.select("member_id", "employee_id", "sex_norm", "group_norm",
                         F.col("age").cast("int"), "valid", "reason")


VALIDATED_MEMBERS_SQL = """
WITH m AS (SELECT *, CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex_norm,
                  lower(trim(study_group)) AS group_norm,
                  year(enroll_dt) - year(birth_dt)
                    - CASE WHEN month(enroll_dt) < month(birth_dt)
                             OR (month(enroll_dt) = month(birth_dt) AND day(enroll_dt) < day(birth_dt))
                           THEN 1 ELSE 0 END AS age FROM members),
r AS (SELECT *, CASE WHEN treatment_group IS NULL OR treatment_group NOT IN (0, 1) THEN 'treatment'
                     WHEN sex_norm IS NULL THEN 'sex' WHEN age IS NULL THEN 'age'
                     WHEN role_tenure_yrs IS NULL OR role_tenure_yrs < 0 OR band_tenure_yrs IS NULL
                       OR band_tenure_yrs < 0 OR dept_tenure_yrs IS NULL OR dept_tenure_yrs < 0
                     THEN 'tenure' END AS reason FROM m)
SELECT member_id, employee_id, sex_norm, group_norm, CAST(age AS INTEGER) AS age, reason IS NULL AS valid,
       reason FROM r
"""
