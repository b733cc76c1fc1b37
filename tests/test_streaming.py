"""Streaming ingest: any batch split and restarts give the batch result."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from cohortlab.plans.common import clean_records
from cohortlab.sources.tables import SCHEMAS
from cohortlab.streaming import ingest


def split_table(src: str, parts: int, reverse: bool) -> str:
    """Copies a stored table into ``parts`` files under a new folder, in a given order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    t = pq.read_table(src)
    n = t.num_rows
    idx = list(range(parts))
    if reverse:
        idx.reverse()
    for k, i in enumerate(idx):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def test_claim_lines_ingest_dedupes_across_restarts(spark, sf0001):
    src = os.path.join(sf0001, "claim_lines.parquet")
    want = clean_records(spark.read.parquet(src).dropDuplicates(["line_id"])).toPandas()
    folder = split_table(src, 5, True)
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    files = sorted(os.listdir(folder))
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(os.path.join(folder, f), os.path.join(staged, f))
        ingest.ingest_claim_lines(spark, staged, SCHEMAS["claim_lines"], target, ckpt)
    got = spark.read.parquet(target).toPandas()
    assert got["line_id"].is_unique
    assert sorted(got["line_id"]) == sorted(want["line_id"])
