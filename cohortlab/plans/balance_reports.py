"""Balance of the 1:3 caliper-matched cohort: distribution profiles, location,
normality, rank and contingency tests between treated members and their
matched controls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import upper_trim
from cohortlab.operators import balance as bt
from cohortlab.operators.profile import to_long
from cohortlab.plans.member_matching import caliper_match_pairs, matched_cohort
from cohortlab.session import materialize

TENURES = ["role_tenure_yrs", "band_tenure_yrs", "dept_tenure_yrs"]


def cohort_long(spark: SparkSession, table_dir: str, extra: list[str] | None = None
                ) -> DataFrame:
    """Matched members' tenures as (member_id, treatment_group, extra..., variable, value)."""
    ids = ["member_id", "treatment_group", *(extra or [])]
    c = matched_cohort(spark, table_dir, columns=[*ids, *TENURES])
    return materialize(to_long(c, ids, TENURES))


def univariate_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Moments, mode, quartiles and range of tenures per group of the matched cohort."""
    long = cohort_long(spark, table_dir).where(F.col("value").isNotNull())
    return bt.univariate(long.drop("member_id"), ["treatment_group", "variable"])


def covariate_extremes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five lowest and highest tenures of each group of the matched cohort, to find entry errors and heavy tails."""
    ends = bt.extremes(cohort_long(spark, table_dir), ["treatment_group", "variable"], "member_id")
    return ends.select("treatment_group", "variable", "side", "i", "member_id", "value", "fitted")


def pair_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    p = caliper_match_pairs(spark, table_dir)
    gaps = p.select("c_employee_id", "k_employee_id",
                    *[(F.col(f"c_{t}") - F.col(f"k_{t}")).alias(t) for t in TENURES])
    return materialize(gaps.unpivot(["c_employee_id", "k_employee_id"], TENURES, "variable",
                                    "value").where(F.col("value").isNotNull()))


def location_tests(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-sample t, sign and signed-rank statistics of matched-pair tenure gaps."""
    return bt.location_tests(pair_gaps(spark, table_dir), ["variable"])


def normality_tests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shapiro-Wilk, Kolmogorov-Smirnov, Cramer-von Mises and Anderson-Darling tests of
    each tenure within each group of the matched cohort."""
    return bt.normality_tests(cohort_long(spark, table_dir), ["treatment_group", "variable"],
                              "member_id")


def qq_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sorted tenure values against normal quantiles per group of the matched cohort."""
    return bt.qq_points(cohort_long(spark, table_dir), ["treatment_group", "variable"],
                        "member_id").select("treatment_group", "variable", "i", "value",
                                            "normal_quantile")


def rank_sum_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wilcoxon rank-sum and Kruskal-Wallis tests of each tenure, treated against controls."""
    return bt.rank_sum_test(cohort_long(spark, table_dir), ["variable"], "treatment_group", 1)


def exact_rank_sum_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact rank-sum p-values for every small manager stratum of the matched cohort."""
    long = cohort_long(spark, table_dir, ["manager_hierarchy_5"]).where(
        F.col("manager_hierarchy_5").isNotNull()).withColumnRenamed("manager_hierarchy_5", "stratum")
    return bt.exact_rank_sum_test(long, ["stratum", "variable"], "treatment_group", 1)


def sex_cells(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    c = matched_cohort(spark, table_dir).withColumn("sex_norm", upper_trim("sex"))
    c = c.where(F.col("sex_norm").isin("M", "F"))
    return bt.two_by_two(c, keys, F.col("treatment_group"), F.col("sex_norm"), (0, 1), ("F", "M"))


def chi_square_tests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chi-square statistics of treatment group by sex in the matched cohort."""
    return bt.chi_square(sex_cells(spark, table_dir, []), [])


def fisher_exact_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fisher's exact test of treatment group by sex per work location."""
    return bt.fisher_exact(sex_cells(spark, table_dir, ["work_location"]), ["work_location"])


def caliper_balance_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Means, SDs and standardized differences of tenures and the male share between
    treated members and matched controls, with the rank-sum p-value of each tenure."""
    c = matched_cohort(spark, table_dir).withColumn(
        "male", F.when(upper_trim("sex") == "M", 1.0).when(upper_trim("sex") == "F", 0.0))
    cols = [*TENURES, "male"]
    long = to_long(c.select("member_id", "treatment_group", *cols),
                   ["member_id", "treatment_group"], cols)
    sd = bt.standardized_differences(long, ["variable"], "treatment_group", 1, 0)
    rs = bt.rank_sum_test(long, ["variable"], "treatment_group", 1).select("variable", "p_two")
    return sd.join(rs, "variable", "left").select(
        "variable", F.col("n_treated").cast("long"), F.col("n_control").cast("long"),
        "mean_treated", "mean_control", "sd_treated", "sd_control", "std_diff",
        F.col("p_two").alias("p_rank_sum"))


# --------------------------------------------------------------------------- reference SQL

def _univariate_sql() -> str:
    from cohortlab.plans.member_matching import CALIPER_TOP3_PAIRS_SQL
    from cohortlab.plans.profiling import _percentile_sql
    union = " UNION ALL ".join(
        f"SELECT member_id, treatment_group, '{t}' AS variable, {t} AS v FROM coh" for t in TENURES)
    return f"""
WITH p AS ({CALIPER_TOP3_PAIRS_SQL}),
ids AS (SELECT case_employee_id AS e FROM p UNION SELECT control_employee_id FROM p),
coh AS (SELECT * FROM members WHERE employee_id IN (SELECT e FROM ids)),
nn AS (SELECT * FROM ({union}) WHERE v IS NOT NULL),
st AS (SELECT treatment_group, variable, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
              var_samp(v) AS variance, min(v) AS mn, max(v) AS mx FROM nn GROUP BY 1, 2),
z AS (SELECT treatment_group, variable, sum(((v - mean) / sd) ^ 3) AS s3, sum(((v - mean) / sd) ^ 4) AS s4
      FROM nn JOIN st USING (treatment_group, variable) WHERE sd > 0 GROUP BY 1, 2),
md AS (SELECT treatment_group, variable, v AS mode FROM
         (SELECT treatment_group, variable, v, count(*) AS c FROM nn GROUP BY 1, 2, 3)
       QUALIFY row_number() OVER (PARTITION BY treatment_group, variable ORDER BY c DESC, v) = 1),
r AS (SELECT treatment_group, variable, v,
             row_number() OVER (PARTITION BY treatment_group, variable ORDER BY v) AS pos,
             count(*) OVER (PARTITION BY treatment_group, variable) AS n FROM nn),
q AS (SELECT treatment_group, variable, {_percentile_sql(1, 4)} AS q1, {_percentile_sql(1, 2)} AS median,
             {_percentile_sql(3, 4)} AS q3 FROM r GROUP BY treatment_group, variable, n)
SELECT treatment_group, variable, CAST(n AS BIGINT) AS n, mean, sd, variance,
       sd / sqrt(n) AS stderr, CASE WHEN mean <> 0 THEN 100 * sd / mean END AS cv,
       CASE WHEN n >= 3 AND sd > 0 THEN n / ((n - 1) * (n - 2)) * s3 END AS skewness,
       CASE WHEN n >= 4 AND sd > 0 THEN n * (n + 1) / ((n - 1) * (n - 2) * (n - 3)) * s4
                                        - 3 * (n - 1) ^ 2 / ((n - 2) * (n - 3)) END AS kurtosis,
       mode, mn AS min, mx AS max, mx - mn AS range, q1, median, q3, q3 - q1 AS iqr
FROM st LEFT JOIN z USING (treatment_group, variable) LEFT JOIN md USING (treatment_group, variable)
        LEFT JOIN q USING (treatment_group, variable)
"""


COHORT_TENURE_PROFILE_SQL = _univariate_sql()
