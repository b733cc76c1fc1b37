"""Scans and sinks for the study tables.

Each table has a declared schema. ``read_table`` checks the stored file against
it before scanning, so a missing or retyped column fails up front instead of
turning into silent nulls. Column lists and filters are applied on the scan so
Catalyst pushes them into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("member_id", L), ("employee_id", S), ("sex", S), ("birth_dt", DT), ("role", S),
        ("department_id", S), ("work_location", S), ("manager_hierarchy_5", S),
        ("role_tenure_yrs", D), ("band_tenure_yrs", D), ("dept_tenure_yrs", D),
        ("occupation_cd", S), ("benefit_period_cd", S), ("study_group", S),
        ("treatment_group", I), ("enroll_dt", DT), ("updated_at", TS),
    ),
    "claims": _schema(
        ("claim_number", S), ("member_id", L), ("load_ts", TS), ("product_group_cd", S),
        ("gender_cd", S), ("birth_dt", DT), ("benefit_start_dt", DT),
        ("benefit_termination_dt", DT), ("incurred_date", DT), ("receive_date", DT),
        ("current_status_dt", DT), ("medical_approved_thru_dt", DT), ("registration_tp", DT),
        ("paid_thru_dt", DT), ("diag3d", S), ("icd_cd", S), ("rec_to_dec_days", I),
        ("decisions", I), ("receive_to_registration_day", I), ("financial_arrangement_cd", I),
        ("latest_complexity_desc", S), ("payroll_frequency_cd", S), ("compensation_amt", D),
        ("paid_to_date_amt", D), ("claim_status_code", S), ("claim_status", S),
        ("status_reason_cd", S), ("study_group", S), ("benefit_period_cd", S),
        ("occupation_cd", S),
    ),
    "claim_lines": _schema(
        ("line_id", L), ("cdp_emp_id", S), ("claim_number", S), ("paid_date", DT),
        ("customer_age", I), ("member_sex", S), ("diagnosis_code", S), ("orig_adj", S),
        ("paid_denied", S), ("paid_amt", D), ("load_ts", TS),
    ),
    "scores": _schema(
        ("item_id", L), ("model", S), ("segment", S), ("engaged", I), ("p_1", D),
        ("scored_at", TS),
    ),
    "matrix_lines": _schema(("line_id", L), ("dataset", S), ("split", S), ("line", S)),
    "match_overrides": _schema(
        ("override_id", L), ("case_employee_id", S), ("control_employee_id", S),
        ("action", S), ("reason", S), ("entered_at", TS),
    ),
}

# Columns whose equal values mark exact repeats of one stored row.
REPEAT_KEYS: dict[str, list[str]] = {
    "claims": ["claim_number", "load_ts"],
    "claim_lines": ["line_id"],
    "scores": ["item_id", "model"],
    "matrix_lines": ["line_id"],
    "match_overrides": ["override_id"],
}


def table_location(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ValueError when a declared column is missing or has another type."""
    have = {f.name.lower(): f.dataType for f in stored.fields}
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            raise ValueError(f"{name}: missing column {f.name}")
        both_ts = all(isinstance(t, (T.TimestampType, T.TimestampNTZType)) for t in (got, f.dataType))
        if got != f.dataType and not both_ts:
            raise ValueError(f"{name}: column {f.name} is {got.simpleString()}, "
                             f"expected {f.dataType.simpleString()}")


def read_table(
    spark: SparkSession,
    table_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Scan a stored table with an optional column list and filter."""
    path = table_location(table_dir, name)
    df = spark.read.parquet(path)
    declared = SCHEMAS.get(name)
    if declared is not None and validate:
        check_schema(df.schema, declared, name)
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    if where is not None:
        df = df.where(where)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"{name}: unknown columns {missing}")
        df = df.select(*columns)
    return df


def read_distinct(
    spark: SparkSession,
    table_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan a table and keep one row of each group of exact repeats.

    Repeats are equal in the table's repeat key and in every other column, so
    deduplicating on the key alone is exact and shuffles only the key.
    """
    keys = REPEAT_KEYS.get(name)
    cols = None if columns is None else list(dict.fromkeys(list(keys or []) + columns))
    df = read_table(spark, table_dir, name, cols, where)
    if keys:
        df = df.dropDuplicates(keys)
    return df if columns is None else df.select(*columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a stored table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table, creating it when needed."""
    df.write.mode("append").parquet(path)


def export_text(df: DataFrame, path: str, columns: list[str], sep: str = ",") -> None:
    """Write the chosen columns as delimited text, one line per row."""
    df.select(*columns).write.mode("overwrite").option("sep", sep).csv(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
