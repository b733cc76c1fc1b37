"""Text quality by co-training: a classifier of contents and one of page metadata teach each other."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.llm.toxicity import labelled_sample

#: Labelled documents of each class, and documents without a label, that the views learn from, at most about.
SAMPLE, POOL = 5000, 10_000
ROUNDS, SURE = 3, 0.95
#: Places that words are hashed to; a text's share of words in each is a feature of its contents.
WORD_PLACES = 256
_MEASURES, _SOURCES, _LANGS = 7 + WORD_PLACES, 32, 8


def _views(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each text's words and characters, and of its page: source, language, length and layout."""
    data, offsets = tx.text_bytes(part.column("text"))
    words, n = tx.split_words(data, offsets), part.num_rows
    counts, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    each = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    pairs = np.unique(tx.mix(words.hashes + words.owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    upper, lower = each((data >= 65) & (data <= 90)), each((data >= 97) & (data <= 122))
    length = np.bincount(words.owner, words.ends - words.starts, n) / counts
    content = np.stack([
        upper / np.maximum(upper + lower, 1), each((data > 32) & (data < 48)) / counts, each(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))) / counts,
        each((data >= 48) & (data <= 57)) / size, length / 10, np.bincount(words.owner[pairs], minlength=n) / counts, np.log1p(words.counts) / 10], 1)
    places = words.owner * WORD_PLACES + (words.hashes % np.uint64(WORD_PLACES)).astype(np.int64)
    shares = np.bincount(places, minlength=n * WORD_PLACES).reshape(n, WORD_PLACES) / counts[:, None]
    content = np.concatenate([content, np.sqrt(shares)], 1)
    lines = each(data == 10) + 1
    code = lambda name, k: np.eye(k)[[zlib.crc32((v or "").encode()) % k for v in part.column(name).to_pylist()]].reshape(n, k)
    page = np.concatenate([np.stack([np.log1p(size) / 10, np.log1p(lines) / 10, np.log1p(size / lines) / 10], 1), code("source", _SOURCES), code("lang", _LANGS)], 1)
    return content, page


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def _measured(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Both views of a bounded sample, its labels, and the quarter of it, by a hash of the IDs, that is held back."""

    def run(part: pa.RecordBatch) -> dict:
        content, page = _views(part)
        return {"order": part.column("order"), "label": part.column("label"), "content": pa.array(list(content), pa.list_(pa.float64())), "page": pa.array(list(page), pa.list_(pa.float64()))}

    columns = {"text": "string", "source": "string", "lang": "string", "label": "int", "order": "bigint"}
    rows = rows.withColumn("order", F.xxhash64("doc_id", F.lit(1)))
    found = tx.map_texts(rows, columns, run, "order bigint, label int, content array<double>, page array<double>").toPandas().sort_values("order", kind="stable")
    widths = {"content": _MEASURES, "page": 3 + _SOURCES + _LANGS}
    return [np.array(found[c].tolist(), float).reshape(len(found), n) for c, n in widths.items()], found["label"].to_numpy(float), found["order"].to_numpy(np.int64) % 4 == 0


def score_quality(docs: DataFrame, train: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document's quality: ``doc_id`` and ``score``, the chance that its label is 1.

    Two views, the text's contents and its page's ``source``, ``lang``, length and layout, each
    have a classifier. In every round each scores documents without a label, and those it is
    sure of join the other's examples. At the end the views' scores are calibrated and combined on a quarter of the labels
    that neither has learned from. Learns from a bounded sample of ``train``; scores all rows.
    Null and empty texts are scored by their page, rows without an ID like all others. With labels of one class only, or none, every score is their mean, or 0.
    """
    known = labelled_sample(train.select("doc_id", "text", "source", "lang"), labels, "quality", SAMPLE)
    views, y, held = _measured(known)
    if len(set(y)) < 2:
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(float(y.max(initial=0))).alias("score"))
    share = min(1.0, POOL / max(train.count(), 1))
    free = train.select("doc_id", "text", "source", "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    free = free.join(labels.where("quality IS NOT NULL").select("doc_id"), "doc_id", "left_anti")
    pool, _, _ = _measured(free.withColumn("label", F.lit(0)))

    lessons = [(v[~held], y[~held]) for v in views]
    for _ in range(ROUNDS):
        models = [_fit(*lesson) for lesson in lessons]
        chances = [1 / (1 + np.exp(-_logit(p, w))) for p, w in zip(pool, models)]
        sure = [(c > SURE) | (c < 1 - SURE) for c in chances]
        lessons = [(np.r_[v[~held], pool[k][sure[1 - k]]], np.r_[y[~held], chances[1 - k][sure[1 - k]] > 0.5]) for k, v in enumerate(views)]
    models = [_fit(*lesson) for lesson in lessons]
    joint = _fit(np.stack([_logit(v[held], w) for v, w in zip(views, models)], 1), y[held])

    def run(part: pa.RecordBatch) -> dict:
        logits = np.stack([_logit(v, w) for v, w in zip(_views(part), models)], 1)
        return {"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-_logit(logits, joint)))}

    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string", "source": "string", "lang": "string"}, run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{table_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = score_quality(docs, docs.where(~tx.held_out("doc_id", 5)), labels)
    return found.select("doc_id", tx.held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
