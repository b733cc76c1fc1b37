"""cohortlab: cohort matching, balance testing, claim metrics, model training and
classifier evaluation as Spark DataFrame jobs.

Every operator takes and returns DataFrames; results never depend on how the
input is partitioned. The ``plans`` package holds the named study jobs, each a
function of ``(spark, table_dir)``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
