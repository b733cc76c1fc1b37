"""Large counts, IDs and statistics, and paths in remote stores."""

from __future__ import annotations

import os

from cohortlab.operators.balance import normality_tests
from cohortlab.operators.evaluation import auc_from_counts
from cohortlab.operators.models import fit_logistic_many
from cohortlab.session import job_table
from cohortlab.sources.matrix import parse_lines


def test_remote_path_does_not_depend_on_working_directory(spark, monkeypatch, tmp_path):
    here = job_table(spark, "hdfs:///data/study", "x")
    monkeypatch.chdir(tmp_path)
    assert job_table(spark, "hdfs:///data/study", "x") == here
    assert os.path.basename(here) == "x"


def test_auc_of_billions_of_rows(spark):
    counts = spark.createDataFrame([("a", 0.2, 4 * 10**9, 0), ("a", 0.8, 4 * 10**9, 4 * 10**9)], "model string, p_1 double, n bigint, e bigint")
    assert auc_from_counts(counts, ["model"]).first().auc == 1.0


def test_matrix_id_above_double_precision(spark):
    line = ",".join(["9007199254740993", "1", *["0.5"] * 97])
    row = parse_lines(spark.createDataFrame([(1, "lr97", "train", line)], "line_id bigint, dataset string, split string, line string")).first()
    assert row.valid and row.item_id == 9007199254740993


def test_normality_p_values_fall_for_far_from_normal_values(spark):
    rows = spark.range(12_000).selectExpr("'a' AS g", "id", "CASE WHEN id % 10 = 0 THEN 100.0 + id % 7 ELSE id / 1e5 END AS value")
    found = normality_tests(rows, ["g"], "id").first()
    assert found.cvm_w2 > 3 and found.p_cvm < 1e-9
    assert found.ad_a2 > 500 and found.p_ad < 1e-9
    assert 0 < found.shapiro_w < 0.9


def test_fitted_models_say_that_they_converged(spark):
    rows = [(0, float(i % 2), [float(i % 7), float((i * i) % 5)]) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, label double, features array<double>")
    assert fit_logistic_many(df, "k", {0: 1.0}, 2)[0].converged
