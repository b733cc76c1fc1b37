"""Structured Streaming ingest of claim snapshots and claim lines.

Both jobs read a folder (or file) of Parquet rows as a stream, so new files
are picked up incrementally, and keep their progress in a checkpoint folder;
a stopped job restarted on the same checkpoint continues where it left off.

* :func:`upsert_current_claims` merges each micro-batch into a bucketed,
  versioned current-claims table (``foreachBatch``). A batch rewrites only the
  hash buckets of the claims it carries, keeping the latest snapshot per claim
  among the bucket's current rows and the batch, then writes a manifest of the
  current version of every bucket as its commit point. Readers follow the newest
  manifest, so a batch that is re-run after a failure simply rewrites its own
  files: nothing is lost or applied twice, and an older snapshot never replaces
  a newer one.
* :func:`ingest_claim_lines` cleans claim lines, drops repeated ``line_id``
  values with streaming deduplication state, and appends to a Parquet file
  sink, whose commit log makes every batch land exactly once. There is no
  watermark, so a late row is never dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.claims import current_claims
from cohortlab.plans.common import clean_records



def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch: folders as they are; a single file
    becomes a glob in its folder that matches only that file."""
    fs, jpath, _ = _jvm_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath, jvm = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath, _ = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_manifests(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose manifest (the commit point) exists, ascending."""
    fs, jdir, _ = _jvm_fs(spark, f"{root}/_manifests")
    if not fs.exists(jdir):
        return []
    out = []
    for st in fs.listStatus(jdir):
        name = st.getPath().getName()
        if name.endswith(".json"):
            out.append(int(name[:-5]))
    return sorted(out)


def read_manifest(spark: SparkSession, root: str, before: int | None = None
                  ) -> tuple[int | None, dict[int, int]]:
    """(bucket count, bucket -> batch id holding its current rows) from the newest
    committed manifest, older than ``before`` when given; (None, {}) when none."""
    ids = [b for b in committed_manifests(spark, root) if before is None or b < before]
    if not ids:
        return None, {}
    doc = json.loads(_read_text(spark, f"{root}/_manifests/{ids[-1]}.json"))
    return int(doc["buckets"]), {int(k): int(v) for k, v in doc["versions"].items()}


def current_manifest(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """Bucket -> batch id holding its current rows (see :func:`read_manifest`)."""
    return read_manifest(spark, root, before)[1]


def _bucket_paths(root: str, manifest: dict[int, int], buckets=None) -> list[str]:
    return [f"{root}/batches/v={v}/_b={b}" for b, v in sorted(manifest.items())
            if buckets is None or b in buckets]


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of a bucketed versioned table (empty when nothing is committed)."""
    paths = _bucket_paths(root, current_manifest(spark, root))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def upsert_current_claims(spark: SparkSession, source: str, schema: T.StructType, target: str,
                          checkpoint: str, columns: list[str], files_per_batch: int = 1000,
                          key: str = "claim_number", ts: str = "load_ts",
                          buckets: int | None = None) -> None:
    """Streams snapshots from ``source`` and keeps the latest row per ``key`` at ``target``.

    The table is split into hash buckets of the key: ``buckets`` of them, by default
    as many as the session's shuffle partitions, fixed for the life of the table
    (the count is kept in every manifest). A micro-batch
    rewrites only the buckets it touches: for those, the latest row per key among
    the bucket's current rows and the batch goes to ``batches/v=<batch id>``; then a
    manifest naming the current version of every bucket is written, which is the
    commit point. A re-run of a batch after a failure rewrites its own folder and
    manifest, so nothing is lost or applied twice; older versions stay, because a
    repeated batch reads them. Runs until everything available
    has been processed (``availableNow``).
    """
    cols = list(dict.fromkeys([key, ts, *columns]))
    out_schema = T.StructType([schema[c] for c in cols])

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored_buckets, manifest = read_manifest(spark, target, before=batch_id)
        n_buckets = stored_buckets or buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions", "200"))
        bucket_of = F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int")
        latest = current_claims(batch.select(*cols), key, ts).withColumn("_b", bucket_of)
        touched = sorted(r["_b"] for r in latest.select("_b").distinct().collect())
        if not touched:
            return
        prev_paths = _bucket_paths(target, manifest, set(touched))
        if prev_paths:
            prev = spark.read.schema(out_schema).parquet(*prev_paths).withColumn("_b", bucket_of)
            latest = current_claims(prev.unionByName(latest.select(*cols, "_b")), key, ts)
            latest = latest.withColumn("_b", bucket_of)
        (latest.select(*cols, "_b").repartition("_b").write.mode("overwrite")
               .partitionBy("_b").parquet(f"{target}/batches/v={batch_id}"))
        new_manifest = dict(manifest)
        for b in touched:
            new_manifest[b] = batch_id
        _write_text(spark, f"{target}/_manifests/{batch_id}.json",
                    json.dumps({"buckets": n_buckets,
                                "versions": {str(k): v for k, v in sorted(new_manifest.items())}}))

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(stream_source(spark, source)))
    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_claim_lines(spark: SparkSession, source: str, schema: T.StructType, target: str,
                       checkpoint: str, files_per_batch: int = 1000) -> None:
    """Streams claim lines from ``source`` into a deduplicated study-period records
    table at ``target``; runs until everything available has been processed."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(stream_source(spark, source)))
    records = clean_records(stream).dropDuplicates(["line_id"])
    q = (records.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
