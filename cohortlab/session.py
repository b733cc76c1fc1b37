"""Session settings the jobs rely on: where durable output and checkpoints go."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cohortlab.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session. Only a local session without one gets a fresh
    folder of its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; iterative jobs checkpoint there"
            )
        configured = tempfile.mkdtemp(prefix="cohortlab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables the study jobs write.

    Taken from ``cohortlab.output.dir`` when set, else a folder beside the
    session's checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
            CHECKPOINT_CONF, None
        )
        if base:
            root = base.rstrip("/") + "/cohortlab-tables"
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="cohortlab-out-")
        else:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_CONF} to a shared folder")
        spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


_SHIPPED_CONF = "cohortlab.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per session.

    Jobs that run pandas code in Python workers pickle functions of this
    package by reference; the workers import it from a zip added with
    ``addPyFile``. Skipped when the package is already importable there.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    stage = tempfile.mkdtemp(prefix="cohortlab-pkg-")
    archive = shutil.make_archive(os.path.join(stage, "cohortlab"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="cohortlab")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")


def job_table(spark: SparkSession, table_dir: str, name: str) -> str:
    """Path of a job's output table for the input tables at ``table_dir``.

    Outputs of different inputs never mix: each input folder gets its own
    subfolder, named by its base name and a short hash of its full path.
    """
    import hashlib

    full = (table_dir if "://" in table_dir else os.path.abspath(table_dir)).rstrip("/")
    tag = os.path.basename(full) + "-" + hashlib.sha1(full.encode()).hexdigest()[:10]
    return os.path.join(output_dir(spark), tag, name)


def materialize(df):
    """Computes ``df`` once and cuts its lineage.

    Used where one intermediate result feeds several branches of a job: the
    branches then read the stored result instead of each recomputing its whole
    plan. The data goes to the session's shared checkpoint folder, so it also
    survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
