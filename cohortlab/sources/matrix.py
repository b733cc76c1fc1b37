"""Headerless numeric design matrices stored as text lines.

Each line is ``id, label, feature_1, ..., feature_w`` separated by commas.
Parsing is done with Spark SQL array functions (split, transform, try_cast),
so it runs inside the JVM on every executor; malformed lines are kept with
``valid`` false so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_distinct, write_table

# Feature count of each stored design matrix.
MATRIX_WIDTHS = {"lr97": 97, "nn194": 194}


def parse_lines(lines: DataFrame, widths: dict[str, int] | None = None,
                line_col: str = "line", dataset_col: str = "dataset") -> DataFrame:
    """Adds ``item_id``, ``label``, ``features`` and ``valid`` to text lines.

    Fields are split on commas with surrounding blanks ignored, and one empty
    field after a final comma is dropped. A line is valid when it has exactly
    two fields plus its dataset's width, every field is a finite number and the
    label is 0 or 1. Invalid lines get null parsed columns.
    """
    widths = widths or MATRIX_WIDTHS
    raw = F.transform(F.split(F.col(line_col), ","), lambda x: F.trim(x))
    fields = F.when(F.element_at(raw, -1) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    nums = F.transform(fields, lambda x: x.try_cast("double"))
    width = None
    for name, w in widths.items():
        width = (F.when(F.col(dataset_col) == name, F.lit(w)) if width is None
                 else width.when(F.col(dataset_col) == name, F.lit(w)))
    finite = F.forall(nums, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    label = F.element_at(nums, 2)
    valid = (F.coalesce(F.size(nums) == width + 2, F.lit(False)) & finite
             & label.isin(0.0, 1.0))
    df = lines.withColumn("_nums", nums).withColumn("valid", F.coalesce(valid, F.lit(False)))
    ok = F.col("valid")
    return df.select(
        *[c for c in lines.columns],
        F.when(ok, F.coalesce(F.get(raw, F.lit(0)).try_cast("long"), F.get("_nums", F.lit(0)).cast("long"))).alias("item_id"),
        F.when(ok, F.element_at("_nums", 2).cast("int")).alias("label"),
        F.when(ok, F.slice("_nums", 3, F.size("_nums") - 2)).alias("features"),
        "valid")


def parsed_matrix(spark: SparkSession, table_dir: str, dataset: str | None = None) -> DataFrame:
    """Distinct stored lines (optionally of one dataset), parsed."""
    where = F.col("dataset") == dataset if dataset else None
    lines = read_distinct(spark, table_dir, "matrix_lines", ["line_id", "dataset", "split", "line"],
                          where)
    return parse_lines(lines)


def quarantine_invalid(parsed: DataFrame, path: str) -> None:
    """Writes invalid lines with their text to the quarantine table at ``path``."""
    write_table(parsed.where(~F.col("valid")).select("line_id", "dataset", "split", "line"), path)
