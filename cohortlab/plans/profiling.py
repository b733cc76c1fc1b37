"""Profiling jobs over the study tables: missingness, correlation, grouped
summaries, frequencies, crosstabs, distribution summaries and covariate
transforms used before matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import profile
from cohortlab.operators import claims as cl
from cohortlab.operators.ranking import with_midranks, value_counts
from cohortlab.plans.common import current_claim_rows, in_study_periods, period_of
from cohortlab.sources.tables import read_distinct, read_table

TENURES = ["role_tenure_yrs", "band_tenure_yrs", "dept_tenure_yrs"]
SHORT = {"role_tenure_yrs": "role", "band_tenure_yrs": "band", "dept_tenure_yrs": "dept"}


def missing_value_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing counts and fractions of every claims column, ascending by fraction."""
    return profile.missing_report(read_table(spark, table_dir, "claims"))


def correlation_ranking(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of band tenure with the other tenures and the treatment flag."""
    m = read_table(spark, table_dir, "members",
                   ["band_tenure_yrs", "role_tenure_yrs", "dept_tenure_yrs", "treatment_group"])
    return profile.correlate_with(m, ["band_tenure_yrs"],
                                  ["role_tenure_yrs", "dept_tenure_yrs", "treatment_group"])


def grouped_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row count and mean compensation and paid amount per product group."""
    c = read_table(spark, table_dir, "claims",
                   ["product_group_cd", "compensation_amt", "paid_to_date_amt"])
    return profile.group_summary(c, ["product_group_cd"], ["compensation_amt", "paid_to_date_amt"],
                                 "avg")


def column_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequency table of diagnosis codes over distinct claim lines."""
    lines = read_distinct(spark, table_dir, "claim_lines", ["diagnosis_code"])
    return profile.frequency(lines, "diagnosis_code")


def crosstab_percents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Study group by claim status over current claims, with cell, row and column percents."""
    cur = current_claim_rows(spark, table_dir, ["study_group", "claim_status_code"])
    return profile.crosstab(cur, F.lower(F.trim("study_group")), F.lower(F.trim("claim_status_code")))


def treated_or_control(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    return read_table(spark, table_dir, "members", ["member_id", "treatment_group", *columns],
                      F.col("treatment_group").isin(0, 1))


def describe_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sum, extremes and exact percentiles of tenures per treatment group."""
    m = treated_or_control(spark, table_dir, TENURES)
    return profile.describe(m.drop("member_id"), ["treatment_group"], TENURES)


def complete_tenures(spark: SparkSession, table_dir: str) -> DataFrame:
    m = treated_or_control(spark, table_dir, TENURES)
    return m.dropna(subset=TENURES)


def midrank_transform(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pooled mid-ranks of the three tenures across cases and controls."""
    m = complete_tenures(spark, table_dir)
    out = m.select("member_id", *TENURES)
    for c in TENURES:
        ranks = with_midranks(value_counts(m, [], c), [], c).select(
            c, F.col("midrank").alias(f"{SHORT[c]}_rank"))
        out = out.join(ranks, c, "inner")
    return out.select("member_id", *[f"{SHORT[c]}_rank" for c in TENURES])


def standardized_covariates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pooled z-scores of the three tenures (sample SD); 0 when the SD is 0 or undefined."""
    m = complete_tenures(spark, table_dir)
    stats = m.agg(*[F.avg(c).alias(f"_mu_{c}") for c in TENURES],
                  *[F.stddev_samp(c).alias(f"_sd_{c}") for c in TENURES])
    j = m.crossJoin(F.broadcast(stats))
    z = {}
    for c in TENURES:
        sd = F.col(f"_sd_{c}")
        z[f"{SHORT[c]}_z"] = F.when(sd.isNull() | F.isnan(sd) | (sd == 0), F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"_mu_{c}")) / sd)
    return j.select("member_id", "treatment_group", *[v.alias(k) for k, v in z.items()])


def claim_lines_period_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and distinct employees, claims and employee-diagnosis pairs per study period."""
    lines = read_distinct(spark, table_dir, "claim_lines",
                          ["cdp_emp_id", "claim_number", "diagnosis_code", "paid_date"],
                          in_study_periods(F.col("paid_date")))
    lines = lines.withColumn("period", period_of(F.col("paid_date")))
    emp = F.trim("cdp_emp_id")
    diag = F.upper(F.trim("diagnosis_code"))
    return lines.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(emp).alias("employees"),
        F.count_distinct("claim_number").alias("claims"),
        F.count_distinct(emp, diag).alias("emp_diag"))


def claim_date_repair(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every claims row with century errors repaired and diagnosis codes normalized."""
    c = read_table(spark, table_dir, "claims", ["claim_number", "load_ts", *cl.CLAIM_DATES,
                                                 "diag3d", "icd_cd"])
    fixed = cl.fix_century(c, cl.CLAIM_DATES)
    return fixed.select("claim_number", "load_ts", *cl.CLAIM_DATES,
                        cl.diag3("diag3d").alias("diag3"), cl.icd5("icd_cd").alias("icd5"))


# --------------------------------------------------------------------------- reference SQL
# Each constant states a job's result in plain SQL over the stored tables (registered as
# views under their names); tests run it in DuckDB and compare with the Spark job.

def _missing_sql_term(name: str, dtype: str) -> str:
    if dtype == "string":
        test = f"{name} IS NULL OR trim({name}) = ''"
    elif dtype == "double":
        test = f"{name} IS NULL OR isnan({name})"
    else:
        test = f"{name} IS NULL"
    return (f"SELECT '{name}' AS variable, CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS n_miss, "
            f"CAST(count(*) AS BIGINT) AS ttlcnt, "
            f"count(*) FILTER (WHERE {test}) / count(*) AS miss_perc FROM claims")


def _claims_sql_types() -> list[tuple[str, str]]:
    from cohortlab.sources.tables import SCHEMAS
    return [(f.name, f.dataType.simpleString()) for f in SCHEMAS["claims"].fields]


MISSING_VALUES_BY_CLAIM_COLUMN_SQL = " UNION ALL ".join(
    _missing_sql_term(n, t) for n, t in _claims_sql_types())

TENURE_CORRELATIONS_SQL = """
SELECT 'band_tenure_yrs' AS resp, pred, corr, abs(corr) AS abs_corr FROM (
  SELECT 'role_tenure_yrs' AS pred, CASE WHEN regr_sxx(band_tenure_yrs, role_tenure_yrs) > 0
         AND regr_syy(band_tenure_yrs, role_tenure_yrs) > 0
         THEN regr_sxy(band_tenure_yrs, role_tenure_yrs) / sqrt(regr_sxx(band_tenure_yrs, role_tenure_yrs)
              * regr_syy(band_tenure_yrs, role_tenure_yrs)) END AS corr FROM members
  UNION ALL
  SELECT 'dept_tenure_yrs', CASE WHEN regr_sxx(band_tenure_yrs, dept_tenure_yrs) > 0
         AND regr_syy(band_tenure_yrs, dept_tenure_yrs) > 0
         THEN regr_sxy(band_tenure_yrs, dept_tenure_yrs) / sqrt(regr_sxx(band_tenure_yrs, dept_tenure_yrs)
              * regr_syy(band_tenure_yrs, dept_tenure_yrs)) END FROM members
  UNION ALL
  SELECT 'treatment_group', CASE WHEN regr_sxx(band_tenure_yrs, CAST(treatment_group AS DOUBLE)) > 0
         AND regr_syy(band_tenure_yrs, CAST(treatment_group AS DOUBLE)) > 0
         THEN regr_sxy(band_tenure_yrs, CAST(treatment_group AS DOUBLE))
              / sqrt(regr_sxx(band_tenure_yrs, CAST(treatment_group AS DOUBLE))
                     * regr_syy(band_tenure_yrs, CAST(treatment_group AS DOUBLE))) END FROM members)
"""

PRODUCT_GROUP_MEANS_SQL = """
SELECT product_group_cd, CAST(count(*) AS BIGINT) AS cnt,
       avg(compensation_amt) AS compensation_amt_avg, avg(paid_to_date_amt) AS paid_to_date_amt_avg
FROM claims GROUP BY product_group_cd
"""

DIAGNOSIS_CODE_FREQUENCY_SQL = """
WITH lines AS (SELECT DISTINCT line_id, diagnosis_code FROM claim_lines),
f AS (SELECT diagnosis_code AS value, count(*) AS frequency FROM lines
      WHERE diagnosis_code IS NOT NULL GROUP BY 1)
SELECT value, CAST(frequency AS BIGINT) AS frequency,
       100.0 * frequency / sum(frequency) OVER () AS percent,
       CAST(sum(frequency) OVER (ORDER BY value ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_frequency,
       100.0 * sum(frequency) OVER (ORDER BY value ROWS UNBOUNDED PRECEDING)
             / sum(frequency) OVER () AS cum_percent
FROM f
"""

CURRENT_CLAIMS_SQL = """
SELECT * FROM claims QUALIFY row_number() OVER (PARTITION BY claim_number ORDER BY load_ts DESC) = 1
"""

GROUP_BY_STATUS_CROSSTAB_SQL = f"""
WITH cur AS ({CURRENT_CLAIMS_SQL}),
c AS (SELECT lower(trim(study_group)) AS row_value, lower(trim(claim_status_code)) AS col_value,
             count(*) AS cnt FROM cur
      WHERE study_group IS NOT NULL AND claim_status_code IS NOT NULL GROUP BY 1, 2)
SELECT row_value, col_value, CAST(cnt AS BIGINT) AS count,
       100.0 * cnt / sum(cnt) OVER () AS percent,
       100.0 * cnt / sum(cnt) OVER (PARTITION BY row_value) AS row_percent,
       100.0 * cnt / sum(cnt) OVER (PARTITION BY col_value) AS col_percent
FROM c
"""


def _percentile_sql(q_num: int, q_den: int) -> str:
    """Value at fraction q over ranked rows ``r`` (pos, n, v) grouped by g, v1: averaging at jumps."""
    j = f"((n * {q_num}) // {q_den})"
    whole = f"((n * {q_num}) % {q_den} = 0)"
    return (f"CASE WHEN {whole} THEN (max(v) FILTER (WHERE pos = {j}) + max(v) FILTER (WHERE pos = {j} + 1)) / 2.0 "
            f"ELSE max(v) FILTER (WHERE pos = {j} + 1) END")


TENURE_PERCENTILES_SQL = f"""
WITH long AS (
  SELECT treatment_group, 'role_tenure_yrs' AS variable, role_tenure_yrs AS v FROM members WHERE treatment_group IN (0, 1)
  UNION ALL SELECT treatment_group, 'band_tenure_yrs', band_tenure_yrs FROM members WHERE treatment_group IN (0, 1)
  UNION ALL SELECT treatment_group, 'dept_tenure_yrs', dept_tenure_yrs FROM members WHERE treatment_group IN (0, 1)),
r AS (SELECT treatment_group, variable, v,
             row_number() OVER (PARTITION BY treatment_group, variable ORDER BY v) AS pos,
             count(*) OVER (PARTITION BY treatment_group, variable) AS n
      FROM long WHERE v IS NOT NULL),
p AS (SELECT treatment_group, variable, {_percentile_sql(1, 10)} AS p10, {_percentile_sql(1, 4)} AS p25,
             {_percentile_sql(1, 2)} AS median, {_percentile_sql(3, 4)} AS p75,
             {_percentile_sql(9, 10)} AS p90
      FROM r GROUP BY treatment_group, variable, n)
SELECT b.treatment_group, b.variable, CAST(count(b.v) AS BIGINT) AS n, avg(b.v) AS mean, sum(b.v) AS sum,
       min(b.v) AS min, max(b.v) AS max, any_value(p.p10) AS p10, any_value(p.p25) AS p25,
       any_value(p.median) AS median, any_value(p.p75) AS p75, any_value(p.p90) AS p90
FROM long b LEFT JOIN p USING (treatment_group, variable)
GROUP BY b.treatment_group, b.variable
"""

_COMPLETE_TENURES = """
SELECT member_id, treatment_group, role_tenure_yrs, band_tenure_yrs, dept_tenure_yrs FROM members
WHERE treatment_group IN (0, 1) AND role_tenure_yrs IS NOT NULL AND band_tenure_yrs IS NOT NULL
  AND dept_tenure_yrs IS NOT NULL
"""

TENURE_MIDRANKS_SQL = f"""
WITH m AS ({_COMPLETE_TENURES})
SELECT member_id,
  rank() OVER (ORDER BY role_tenure_yrs) + (count(*) OVER (PARTITION BY role_tenure_yrs) - 1) / 2.0 AS role_rank,
  rank() OVER (ORDER BY band_tenure_yrs) + (count(*) OVER (PARTITION BY band_tenure_yrs) - 1) / 2.0 AS band_rank,
  rank() OVER (ORDER BY dept_tenure_yrs) + (count(*) OVER (PARTITION BY dept_tenure_yrs) - 1) / 2.0 AS dept_rank
FROM m
"""

TENURE_ZSCORES_SQL = f"""
WITH m AS ({_COMPLETE_TENURES}),
s AS (SELECT avg(role_tenure_yrs) AS mr, stddev_samp(role_tenure_yrs) AS sr,
             avg(band_tenure_yrs) AS mb, stddev_samp(band_tenure_yrs) AS sb,
             avg(dept_tenure_yrs) AS md, stddev_samp(dept_tenure_yrs) AS sd FROM m)
SELECT member_id, treatment_group,
  CASE WHEN sr IS NULL OR sr = 0 THEN 0.0 ELSE (role_tenure_yrs - mr) / sr END AS role_z,
  CASE WHEN sb IS NULL OR sb = 0 THEN 0.0 ELSE (band_tenure_yrs - mb) / sb END AS band_z,
  CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE (dept_tenure_yrs - md) / sd END AS dept_z
FROM m, s
"""

STUDY_PERIOD_SQL = """CASE WHEN paid_date BETWEEN DATE '2019-04-01' AND DATE '2019-06-30' THEN 'pre'
     WHEN paid_date BETWEEN DATE '2019-07-15' AND DATE '2019-10-13' THEN 'post' END"""

CLAIM_LINES_BY_PERIOD_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) *, {STUDY_PERIOD_SQL} AS period FROM claim_lines)
SELECT period, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trim(cdp_emp_id)) AS BIGINT) AS employees,
       CAST(count(DISTINCT claim_number) AS BIGINT) AS claims,
       CAST(count(DISTINCT (trim(cdp_emp_id), upper(trim(diagnosis_code))))
            FILTER (WHERE diagnosis_code IS NOT NULL) AS BIGINT) AS emp_diag
FROM l WHERE period IS NOT NULL GROUP BY period
"""


def repaired_date_sql(c: str) -> str:
    return f"CASE WHEN year({c}) < 1960 THEN CAST({c} + INTERVAL 100 YEAR AS DATE) ELSE {c} END"


_DATES = ["benefit_start_dt", "benefit_termination_dt", "incurred_date", "receive_date",
          "current_status_dt", "medical_approved_thru_dt", "registration_tp", "paid_thru_dt"]

REPAIRED_CLAIM_DATES_SQL = ("SELECT claim_number, load_ts, "
                            + ", ".join(f"{repaired_date_sql(c)} AS {c}" for c in _DATES)
                            + ", substr(diag3d, 1, 3) AS diag3, replace(substr(icd_cd, 1, 5), ' ', '') AS icd5"
                            + " FROM claims")
