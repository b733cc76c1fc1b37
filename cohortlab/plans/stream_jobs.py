"""Streaming ingest jobs over the stored tables (see :mod:`cohortlab.streaming.ingest`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import job_table
from cohortlab.sources.tables import SCHEMAS, table_location
from cohortlab.streaming import ingest

CURRENT_CLAIM_COLUMNS = ["claim_number", "member_id", "load_ts", "claim_status_code",
                         "paid_to_date_amt"]


def claims_snapshot_upsert_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streams claim snapshots and upserts the latest state of each claim; returns the
    current-claims table after everything available has been applied."""
    # The table and the stream's progress live in one folder, so they are kept or
    # removed together.
    root = job_table(spark, table_dir, "streams/current_claims_bucketed")
    target = f"{root}/table"
    ingest.upsert_current_claims(
        spark, table_location(table_dir, "claims"), SCHEMAS["claims"], target,
        f"{root}/checkpoint", CURRENT_CLAIM_COLUMNS)
    schema = SCHEMAS["claims"]
    cur = ingest.read_current(spark, target,
                              type(schema)([schema[c] for c in CURRENT_CLAIM_COLUMNS]))
    return cur.select(*CURRENT_CLAIM_COLUMNS).withColumn("load_ts", F.col("load_ts").cast("timestamp"))


def claim_lines_incremental_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streams claim lines into the deduplicated study-period records table; returns it."""
    root = job_table(spark, table_dir, "streams/study_records")
    target = f"{root}/table"
    ingest.ingest_claim_lines(
        spark, table_location(table_dir, "claim_lines"), SCHEMAS["claim_lines"], target,
        f"{root}/checkpoint")
    return spark.read.parquet(target).select(
        "line_id", "cdp_emp_id", "diagnosis_code", "member_sex", "customer_age", "paid_date",
        "period")
