"""Inputs shared by several jobs: current claims, study-period claim records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import claims as cl
from cohortlab.sources.tables import read_distinct, read_table

# Study periods, inclusive: before and after the programme start.
PERIODS = {"pre": ("2019-04-01", "2019-06-30"), "post": ("2019-07-15", "2019-10-13")}


def period_of(date: Column) -> Column:
    """Name of the study period holding ``date``; null outside every period."""
    out = None
    for name, (lo, hi) in PERIODS.items():
        cond = date.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def in_study_periods(date: Column) -> Column:
    """True when ``date`` lies in a study period: a plain range test that Parquet
    scans can use to skip row groups."""
    cond = None
    for lo, hi in PERIODS.values():
        c = (date >= F.lit(lo).cast("date")) & (date <= F.lit(hi).cast("date"))
        cond = c if cond is None else cond | c
    return cond


def usable_diagnosis(code: Column) -> Column:
    """A diagnosis code that is present, not blank and not the junk value 0."""
    d = F.upper(F.trim(code))
    return d.isNotNull() & (d != "") & (d != "0")


def current_claim_rows(spark: SparkSession, table_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Latest snapshot of each claim (columns: claim_number, load_ts and ``columns``)."""
    cols = None if columns is None else ["claim_number", "load_ts",
                                         *[c for c in columns if c not in ("claim_number", "load_ts")]]
    return cl.current_claims(read_table(spark, table_dir, "claims", cols))


# Columns the claim metrics and outcome reports read; the rest of the claims table is
# never scanned by them.
CLAIM_METRIC_COLUMNS = [
    "member_id", *cl.CLAIM_DATES, "rec_to_dec_days", "decisions", "product_group_cd",
    "claim_status_code", "status_reason_cd", "financial_arrangement_cd", "paid_to_date_amt",
    "study_group", "compensation_amt", "payroll_frequency_cd", "birth_dt",
]


def prepared_current_claims(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current claims with repaired dates and every claim metric."""
    return cl.prepared_claims(current_claim_rows(spark, table_dir, CLAIM_METRIC_COLUMNS))


def clean_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Claim lines inside a study period with a usable diagnosis, codes normalized;
    ``keep`` columns are carried along unchanged.

    Input must already hold one row per line_id.
    """
    diag = F.upper(F.trim("diagnosis_code"))
    out = lines.select(
        "line_id", F.trim("cdp_emp_id").alias("cdp_emp_id"), diag.alias("diagnosis_code"),
        F.upper(F.trim("member_sex")).alias("member_sex"), "customer_age", "paid_date",
        period_of(F.col("paid_date")).alias("period"), *(keep or []))
    return out.where(F.col("period").isNotNull() & F.col("diagnosis_code").isNotNull()
                     & (F.col("diagnosis_code") != "") & (F.col("diagnosis_code") != "0"))


RECORD_SOURCE_COLUMNS = ["cdp_emp_id", "diagnosis_code", "member_sex", "customer_age", "paid_date"]


def study_lines(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """Distinct claim lines inside the study periods with a usable diagnosis.

    Rows equal in line_id are copies, so the filters run on the scan, before the
    repeats are removed: the date range reaches the Parquet reader and only the
    study-period rows are shuffled.
    """
    where = in_study_periods(F.col("paid_date")) & usable_diagnosis(F.col("diagnosis_code"))
    return read_distinct(spark, table_dir, "claim_lines", columns, where)


def study_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct claim lines of the study periods, as used for record matching."""
    return clean_records(study_lines(spark, table_dir, ["line_id", *RECORD_SOURCE_COLUMNS]))
