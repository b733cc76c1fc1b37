"""Toxicity scores from boosted trees over a few dense measures of each text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.session import materialize

#: Labelled documents of each class that the model is learned from, at most about this many.
SAMPLE = 8000
#: Words of the learned lexicon, at most.
LEXICON = 500
#: Words that address a reader, in lower case.
SECOND_PERSON = ("you", "your", "you're", "yours", "u", "ur", "du", "dein", "deine", "dich", "tu", "toi", "te", "ton", "vous", "votre", "usted")
NEAR = 5
#: Characters that stand in for letters in masked words.
MASKS = b"@$0134*"
FEATURES = ("lexicon_share", "lexicon_strength", "lexicon_peak", "lexicon_words", "near_reader", "capitals", "exclamations",
            "punctuation", "masked_words", "log_words")
#: Punctuation stripped from the ends of words before they are looked up.
_TABLE = tx.byte_table(bytes(b for b in range(128) if not chr(b).isalnum() and chr(b) not in "'@$*"), lower=True)


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    data, offsets = tx.text_bytes(pa.array(words, pa.string()))
    return np.sort(tx.split_words(data, offsets, _TABLE).hashes)


def _found(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
    return (known[at] == values if len(known) else np.zeros(len(values), bool)), at


def _contexts(part: pa.RecordBatch) -> dict:
    """Distinct pairs of a word and the word before it, by label."""
    data, offsets = tx.text_bytes(part.column("text"))
    words = tx.split_words(data, offsets, _TABLE)
    before = np.zeros_like(words.hashes)
    before[1:] = words.hashes[:-1]
    before[words.first[:-1][words.counts > 0]] = 0
    toxic = part.column("label").to_numpy()[words.owner]
    rows = np.unique(np.stack([words.hashes, before, toxic.astype(np.uint64)], 1), axis=0)
    word, before, label = np.ascontiguousarray(rows.T)
    return {"word": word.view(np.int64), "before": before.view(np.int64), "label": label.astype(np.int32)}


def learn_lexicon(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words typical of toxic texts, as sorted hashes and log odds.

    A word counts once for each word that it follows, so that copies of one text weigh no
    more than the text.
    """
    rows = tx.map_texts(sample, {"text": "string", "label": "int"}, _contexts, "word bigint, before bigint, label int").distinct()
    counts = rows.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all_toxic") + 1)) - F.log((F.col("clean") + 0.5) / (F.col("all_clean") + 1))
    found = (counts.where("toxic >= 5").crossJoin(F.broadcast(totals)).select("word", "toxic", odds.alias("odds")).where("odds > 1.5")
             .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "word").limit(LEXICON).toPandas())
    words, odds = found["word"].to_numpy(np.int64).view(np.uint64), found["odds"].to_numpy(float)
    order = np.argsort(words)
    return words[order], odds[order]


def toxicity_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], keep: dict[str, str]) -> DataFrame:
    """The columns of ``keep`` and an array of ``FEATURES`` for each text; an empty text has zeros."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    readers, masks = _word_hashes(SECOND_PERSON), np.frombuffer(MASKS, np.uint8)

    def measure(part: pa.RecordBatch) -> dict:
        data, offsets = tx.text_bytes(part.column("text"))
        words, n = tx.split_words(data, offsets, _TABLE), part.num_rows
        owner, counts = words.owner, np.maximum(words.counts, 1)
        lexicon, odds = known.value
        hit, at = _found(words.hashes, lexicon)
        weight = np.where(hit, odds[at], 0) if len(odds) else np.zeros(len(hit))
        reader = np.concatenate([[0], np.cumsum(_found(words.hashes, readers)[0])])
        at = np.arange(len(owner))
        low, high = np.maximum(words.first[owner], at - NEAR), np.minimum(words.first[owner + 1], at + NEAR + 1)
        near = hit & (reader[high] > reader[low])
        by_doc = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        letters, size = (data >= 65) & (data <= 90), np.maximum(np.diff(offsets), 1)
        masked = np.concatenate([[0], np.cumsum(np.isin(data, masks))])
        lettered = np.concatenate([[0], np.cumsum((data | 32 >= 97) & (data | 32 <= 122))])
        obscured = (masked[words.ends] > masked[words.starts]) & (lettered[words.ends] > lettered[words.starts])
        peak, distinct = np.zeros(n), np.zeros(n)
        np.maximum.at(peak, owner[hit], weight[hit])
        pairs = np.unique(np.stack([owner[hit].astype(np.uint64), words.hashes[hit]], 1), axis=0)
        distinct += np.bincount(pairs[:, 0].astype(np.int64), minlength=n)
        sums = lambda values: np.bincount(owner, values, n)
        features = np.stack([
            sums(hit) / counts, sums(weight) / counts, peak, distinct, sums(near), by_doc(letters) / size, by_doc(data == 33) / size,
            by_doc((data > 32) & (data < 48)) / size, sums(obscured) / counts, np.log1p(words.counts)], 1)
        return {c: part.column(c) for c in keep} | {"features": pa.array(list(features), pa.list_(pa.float64()))}

    schema = ", ".join(f"{c} {t}" for c, t in keep.items()) + ", features array<double>"
    return tx.map_texts(docs, keep | {"text": "string"}, measure, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, size: int = SAMPLE) -> DataFrame:
    """Rows with a label 0 or 1 in ``column`` of ``labels``, about ``size`` of each class at most, picked by a hash of their IDs.

    ``total`` is the number of all labels of a row's class. Labels of IDs that ``docs`` doesn't have count for nothing.
    """
    known = labels.where(F.col(column).isin(0, 1)).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    known = materialize(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, size / sizes.get(1, 1)).otherwise(size / sizes.get(0, 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    total = F.when(F.col("label") == 1, F.lit(sizes.get(1, 0))).otherwise(F.lit(sizes.get(0, 0)))
    return docs.join(F.broadcast(picked), "doc_id").withColumn("total", total.cast("long"))


def score_toxicity(docs: DataFrame, train: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every text for toxicity: ``doc_id`` and ``score``, the calibrated chance that it is toxic.

    Learns from the rows of ``train`` that ``labels`` marks in ``toxic``, a bounded sample of
    each class: first a lexicon, then boosted trees over the ``FEATURES``, then an isotonic
    curve from their margins to the labels' shares on a quarter of the sample that the trees
    haven't seen. Repeated rows of ``docs`` each get a row; null and empty texts get the
    score of a text without words. With labels of one class only, or none, every score is their mean, or 0.
    """
    sample = materialize(labelled_sample(train.select("doc_id", "text"), labels, "toxic"))
    sizes = {r.label: r for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.first("total").alias("total")).collect()}
    if len(sizes) < 2:
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(float(max(sizes, default=0))).alias("score"))
    lexicon = learn_lexicon(sample)
    vector = array_to_vector("features").alias("features")
    rows = materialize(toxicity_features(sample, lexicon, {"doc_id": "bigint", "label": "int"}).select("doc_id", "label", vector))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=1, minInstancesPerNode=5).fit(rows.where(~held))
    margin = lambda df: trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction")
    # The sample holds the classes at other rates than the labels; weights bring the shares back.
    weight = F.when(F.col("label") == 1, sizes[1].total / sizes[1].n).otherwise(sizes[0].total / sizes[0].n)
    curve = IsotonicRegression(labelCol="label", featuresCol="margin", weightCol="weight").fit(margin(rows).where(held).withColumn("weight", weight))
    scored = margin(toxicity_features(docs, lexicon, {"doc_id": "bigint"}).select("doc_id", vector))
    return curve.transform(scored).select("doc_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{table_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs, docs.where(~tx.held_out("doc_id", 5)), labels)
    return found.select("doc_id", tx.held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
