"""Mixes sources of documents to target weights; DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.draws import priority, quota_cuts
from cohortlab.operators.ranking import dense_number, group_key
from cohortlab.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def fill_level(sources: DataFrame, wanted: float) -> float:
    """The level at which ``least(most, weight * level)`` adds up to ``wanted`` over all sources.

    Sources that would pass their ``most`` are clamped there, and what they leave is dealt to the others
    by weight, until none passes. Each round is one aggregate. Infinite if all sources are clamped.
    """
    level, clamped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        now = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("most"))).alias("most"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now["n"] == clamped:
            return level
        if not now["open"]:
            return math.inf
        level, clamped = max(wanted - (now["most"] or 0), 0) / now["open"], now["n"]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2, seed: int = 0) -> DataFrame:
    """Says how often a mix of all sources takes each document: ``repeats``, and ``taken``, its words times that.

    The mix has ``share`` times the words of all documents. Sources in the order of their names, null last, get
    ``weights`` in turn; no source is taken more than ``epochs`` times. All documents of a source are taken as often as its
    ``target`` has room for the whole source. The rest of the target is drawn from it in a seeded random order,
    so a source misses its target by half of one document at most.

    Other columns: ``doc_id``, ``source``, ``size`` (words of the text; null has none), ``source_size`` and ``target``.
    A null ID or source is a value like any other. Rows with one ID and text are drawn together.
    An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), priority(seed, "doc_id", "text").alias("order")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    places = dense_number(sources.where("source IS NOT NULL"), ["source"], "place").select(F.col("source").alias("name"), "place")
    # The null source has no place: it comes after all others.
    turn = F.coalesce(F.col("place") - 1, F.lit(places.count())) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    sources = materialize(sources.join(places, F.col("source") == F.col("name"), "left").select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(epochs))).alias("most")))

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least("most", F.col("weight") * F.lit(fill_level(sources, share * total)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = sources.withColumn("target", target).withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    cuts = quota_cuts(sized, ["source"], "order", F.col("size"), plan, "rest")
    plan = plan.withColumn("group", group_key(["source"])).join(cuts, "group").select("group", "source_size", "target", "whole", "cut")
    repeats = F.col("whole") + (F.col("order") <= F.col("cut")).cast("long")
    taken = sized.withColumn("group", group_key(["source"])).join(plan, "group").withColumn("repeats", F.when(F.col("size") > 0, repeats).otherwise(F.col("whole")))
    return taken.select("doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, with sources weighing 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{table_dir}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "repeats")
