"""Finds phrases whose words occur together far more often than apart, by mining shards of the texts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.session import materialize, ship_package

#: Texts are dealt into this many shards at least, and into more where a shard would have more bytes.
LEAST_SHARDS, SHARD_BYTES = 24, 32 << 20
#: The filter of candidates has 16 to 32 bits for each, and 2**28 at most; a full one lets more phrases through to the exact count.
_FILTER_BITS = 28
_ENDS = b".,;:!?\n\v\f\r"
_WORDS = tx.byte_table(b" \t" + _ENDS, lower=True)
_LOWER = tx.byte_table(b"", lower=True)
_IS_END = np.zeros(256, np.int32)
_IS_END[list(_ENDS)] = 1


class _Phrases:
    """The phrases of a slice of texts; a phrase's key depends on its words and language."""

    def __init__(self, part: pa.RecordBatch):
        self.data, offsets = tx.text_bytes(part.column("text"))
        self.words = tx.split_words(self.data, offsets, _WORDS)
        coded = part.column("lang").dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        self.lang = coded.indices.to_numpy()[self.words.owner]
        self.salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.names], np.uint64)
        piece = np.cumsum(_IS_END[self.data])[self.words.starts] if len(self.words.starts) else np.zeros(0, np.int32)
        begins = np.flatnonzero((np.diff(piece) != 0) | (np.diff(self.words.owner) != 0)) + 1
        self.first = np.concatenate([[0], begins, [len(piece)]]).astype(np.int64)

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all phrases of ``size`` words, and the word where each begins."""
        hashes, at = tx.windows(self.words.hashes, self.first, size)
        return tx.mix(hashes ^ self.salts[self.lang[at]]), at

    def text(self, at: np.ndarray, size: int) -> list[str]:
        raw = _LOWER[self.data].tobytes()
        return [b" ".join(raw[i:j].split()).decode() for i, j in zip(self.words.starts[at].tolist(), self.words.ends[at + size - 1].tolist())]


def _passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key may be one of those that ``bits`` was made of."""
    cell = keys & np.uint64(8 * len(bits) - 1)
    return (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each possible end of a key, set where ``keys`` has one."""
    size = min(max(16 * keys.count(), 1 << 15), 1 << _FILTER_BITS)
    size = 1 << (size - 1).bit_length()
    cell = F.col("key").bitwiseAND(F.lit(size - 1)) + 1
    found = keys.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    bits = np.zeros((size >> 15, 4096), np.uint8)
    for row in found:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


class _Shards:
    """Texts dealt into shards, one for each partition, with the support that each shard asks for.

    A phrase with ``support`` occurrences has at least its share of them in some shard, so
    a shard that holds a tenth of a language's bytes needs to report only phrases with a tenth of the support.
    """

    def __init__(self, docs: DataFrame, support: int):
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.support, self.texts = support, materialize(rows.repartition(max(-(-size // SHARD_BYTES), LEAST_SHARDS)))
        held = self.texts.groupBy(F.spark_partition_id().alias("shard"), "lang").agg(F.sum(F.octet_length("text")).alias("held"))
        held = materialize(held)
        totals = held.groupBy("lang").agg(F.sum("held").alias("total"))
        self.totals = {r["lang"]: r["total"] for r in totals.collect()}
        # What all shards together may leave out of a phrase's count.
        left = F.greatest(F.ceil(F.col("held") * support / F.col("total")) - 1, F.lit(0))
        self.unseen = held.where("held > 0").join(totals, "lang").groupBy("lang").agg(F.sum(left).alias("unseen"))

    def mined(self, sizes: tuple[int, ...], chosen: Callable[[_Phrases, int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """Keys of the phrases that may reach the support in all shards; ``chosen`` gives the keys to count, and their places."""
        totals, support = self.totals, self.support

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple[str, int], list[np.ndarray]] = {}
            size_of = dict.fromkeys(totals, 0)
            for part in (part for batch in batches for part in tx.slices(batch, "text")):
                for name, size in zip(part.column("lang").to_pylist(), pc.binary_length(part.column("text")).to_pylist()):
                    size_of[name] += size
                phrases = _Phrases(part)
                for size in sizes:
                    keys, at = chosen(phrases, size)
                    for i, name in enumerate(phrases.names):
                        held.setdefault((name, size), []).append(keys[phrases.lang[at] == i])
            for (name, size) in list(held):
                keys, counts = np.unique(np.concatenate(held.pop((name, size))), return_counts=True)
                least = max(int(np.ceil(size_of[name] * support / max(totals[name], 1))), 1)
                keys, over = keys[counts >= least].view(np.int64), counts[counts >= least] - (least - 1)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(over.astype(np.int32))], ["lang", "key", "over"])

        found = self.texts.mapInArrow(run, "lang string, key bigint, over int").groupBy("lang", "key").agg(F.sum("over").alias("over"))
        return materialize(found.join(F.broadcast(self.unseen), "lang").where(F.col("over") + F.col("unseen") >= support).select("key"))


def frequent_phrases(docs: DataFrame, longest: int = 4, support: int = 30) -> DataFrame:
    """Words and phrases of up to ``longest`` words with at least ``support`` occurrences in texts of one language.

    Columns ``lang``, ``phrase``, ``size`` and ``n``; the row with an empty phrase and size 0 counts all words. Each shard
    is mined whole at its share of the support. Longer phrases are looked for where all their pairs of neighbours may be frequent. All
    phrases that some shard makes possible are then counted exactly in all texts.
    """
    ship_package(docs.sparkSession)
    spread = docs.sparkSession.sparkContext.broadcast
    shards = _Shards(docs, support)
    short = shards.mined((1, 2), lambda phrases, size: phrases.keys(size))
    pairs = spread(_filter(short))

    def of_frequent_pairs(phrases: _Phrases, size: int) -> tuple[np.ndarray, np.ndarray]:
        good = np.zeros(len(phrases.lang) + 1, bool)
        keys, at = phrases.keys(2)
        good[at] = _passes(keys, pairs.value)
        keys, at = phrases.keys(size)
        kept = np.logical_and.reduce([good[at + i] for i in range(size - 1)])
        return keys[kept], at[kept]

    candidates = short.union(shards.mined(tuple(range(3, longest + 1)), of_frequent_pairs)) if longest > 2 else short
    wanted = spread(_filter(candidates))

    def count(part: pa.RecordBatch) -> dict:
        phrases = _Phrases(part)
        langs, texts, sizes, counts = [np.arange(len(phrases.names))], [""] * len(phrases.names), [np.zeros(len(phrases.names), np.int32)], [np.bincount(phrases.lang, minlength=len(phrases.names))]
        for size in range(1, longest + 1):
            keys, at = phrases.keys(size)
            kept = _passes(keys, wanted.value)
            _, first, n = np.unique(keys[kept], return_index=True, return_counts=True)
            at = at[kept][first]
            langs.append(phrases.lang[at]), sizes.append(np.full(len(at), size, np.int32)), counts.append(n)
            texts += phrases.text(at, size)
        return {"lang": pa.array(phrases.names, pa.string()).take(pa.array(np.concatenate(langs))), "phrase": pa.array(texts, pa.string()),
                "size": np.concatenate(sizes), "n": np.concatenate(counts).astype(np.int64)}

    counted = tx.map_texts(shards.texts, {"lang": "string", "text": "string"}, count, "lang string, phrase string, size int, n bigint")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("size") == 0))


def _scored(found: DataFrame) -> DataFrame:
    """Phrases with the cut that scores lowest: ``a``, ``l`` and ``r`` count the phrase and both its parts."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.where("size > 1").withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = lambda side, n: found.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    # Whole numbers of up to 38 digits, so that no product overflows and nothing is rounded.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    cuts = cuts.withColumn("score", score.cast("long"))
    return cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "size", "a", "cut.*")


def _covered(found: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    spots = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: F.array_join(F.slice("words", i, m), " "))))
    inner = found.where("size > 2").withColumn("words", words).select("lang", F.explode(spots).alias("phrase"), F.col("n").alias("longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return found.join(most, ["lang", "phrase"]).where(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, support: int = 30, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are lower-case (A-Z) and end at blanks; phrases don't go across ``.,;:!?`` or line ends. A phrase of 2 to ``longest`` words with
    ``support`` occurrences scores 2,000,000 a / (l + r): its count by those of its two parts, at the cut where that is least.
    Phrases are dropped if ``percent`` hundredths of their occurrences, or more, may lie in one longer phrase. Columns: ``lang`` (``und`` where
    it is null), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Ties go by count, then by text. Null and
    empty texts have no words; repeated rows count again; other columns are not read. The number of languages must be small.
    """
    found = materialize(frequent_phrases(docs, longest, support))
    kept = _scored(found).join(_covered(found, percent), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of 64 parts first, so that no task sorts all phrases of a language.
    part = kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64)))
    best = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = found.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{table_dir}/documents.parquet"))
