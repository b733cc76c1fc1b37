"""Language identification with Bloom filters of character n-grams, one bit for each language."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm import text as tx

LENGTHS = (2, 3, 4)
SLOTS_LOG2 = 20
PROBES = 2
#: Documents of each language that the filters are learned from, at most about this many.
SAMPLE = 3000
#: N-grams that each language's filter holds, at most.
CAPACITY = 60_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(texts: list[str | None]):
    """Yields, for each length, hashes of all n-grams and the text that each is from.

    Texts are lower-cased and whatever is no letter is a blank; an n-gram may have a blank
    at either end but not inside.
    """
    lowered = [(t or "").lower() for t in texts]
    lengths = np.fromiter((len(t) + 2 for t in lowered), np.int64, len(lowered))
    codes = np.frombuffer(" ".join(["", *(t + " " for t in lowered)]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lowered), dtype=np.int32), lengths)
    for n in LENGTHS:
        m = max(len(codes) - n + 1, 0)
        good = letter[:m] | letter[n - 1:n - 1 + m]
        total = np.full(m, n, np.uint64)
        for k in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + m]
            if 0 < k < n - 1:
                good &= letter[k:k + m]
        good = np.flatnonzero(good)
        yield tx.mix(total[good]), owner[:m][good]


@dataclass
class LanguageFilters:
    """Bloom filters of all languages, sliced by slot: a slot's bit L belongs to language L.

    One lookup of an n-gram reads ``PROBES`` slots; the bits set in all of them are the
    languages that hold it. Each 64 languages have an array of their own.
    """

    languages: list[str]
    slots: np.ndarray  # (blocks of 64 languages, slots)

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams)
        slots = np.zeros((-(-len(languages) // 64), 1 << SLOTS_LOG2), np.uint64)
        for k, language in enumerate(languages):
            for at in cls._places(ngrams[language]):
                slots[k // 64][np.unique(at)] |= np.uint64(1 << (k % 64))
        return cls(languages, slots)

    @staticmethod
    def _places(hashes: np.ndarray) -> list[np.ndarray]:
        mask = np.uint64((1 << SLOTS_LOG2) - 1)
        return [((hashes >> np.uint64(SLOTS_LOG2 * p)) & mask).astype(np.int64) for p in range(PROBES)]

    def holding(self, hashes: np.ndarray) -> np.ndarray:
        """Bit masks of the languages that hold each n-gram."""
        return functools.reduce(np.bitwise_and, (self.slots[:, at] for at in self._places(hashes)))

    @functools.cached_property
    def false_rates(self) -> np.ndarray:
        fills = [np.mean(self.slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(self.languages))]
        return np.array(fills) ** PROBES

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Share of each text's n-grams that each language holds, without expected false positives."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for hashes, owner in _ngrams(texts):
            masks = self.holding(hashes)
            total += np.bincount(owner, minlength=len(texts))
            for k in range(len(self.languages)):
                hits[:, k] += np.bincount(owner[(masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(bool)], minlength=len(texts))
        share = hits / np.maximum(total, 1)[:, None]
        return np.clip((share - self.false_rates) / np.maximum(1 - self.false_rates, 1e-9), 0, 1)


def _count(part: pa.RecordBatch) -> dict:
    langs, code = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    out = []
    for hashes, owner in _ngrams(part.column("text").to_pylist()):
        for k in range(len(langs)):
            found, counts = np.unique(hashes[code[owner] == k], return_counts=True)
            out.append((np.full(len(found), k), found, counts))
    which, found, counts = map(np.concatenate, zip(*out))
    return {"lang": pa.array(langs[which], pa.string()), "ngram": found.view(np.int64), "n": counts.astype(np.int64)}


def train_filters(labelled: DataFrame) -> LanguageFilters:
    """Learns the filters from rows with ``text`` and ``lang``; rows without either are ignored.

    Uses about ``SAMPLE`` documents of each language, picked by a hash of their text. An n-gram enters the filter of
    every language in which it is at least half as frequent as in any other, at most the
    ``CAPACITY`` most frequent ones.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", F.col("lang").cast("string"))
    sizes = labelled.groupBy("lang").count()
    shares = F.broadcast(sizes.select("lang", (F.lit(SAMPLE) / F.col("count")).alias("share")))
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = labelled.join(shares, "lang").where(pick)
    counts = tx.map_texts(sample, {"text": "string", "lang": "string"}, _count, "lang string, ngram bigint, n bigint")
    counts = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.where("n > 1").join(F.broadcast(totals), "lang").select("lang", "ngram", (F.col("n") / F.col("total")).alias("rate"))
    own = rates.withColumn("most", F.max("rate").over(Window.partitionBy("ngram"))).where("rate >= 0.5 * most")
    top = own.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("rate"), "ngram"))).where(F.col("place") <= CAPACITY)
    rows = top.select("lang", "ngram").toPandas()
    return LanguageFilters.build({lang: of["ngram"].to_numpy(np.int64).view(np.uint64) for lang, of in rows.groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predicts the language of every text: the one whose filter holds most of its n-grams.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the best language's part of all
    languages' shares. A null text or one without a letter, or any text if no language was
    learned, is ``und`` with score 0. Ties go to the first language by name.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(part: pa.RecordBatch) -> dict:
        filters, texts = known.value, part.column("text").to_pylist()
        none = np.array([not any(map(str.isalpha, t or "")) for t in texts], bool)
        if not filters.languages:
            return {"doc_id": part.column("doc_id"), "lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        shares = filters.shares(texts)
        best = shares.argmax(1)
        score = shares.max(1) / np.maximum(shares.sum(1), 1e-12)
        names = np.where(none, UNKNOWN, np.array(filters.languages, object)[best])
        return {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": np.where(none, 0.0, score)}

    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string"}, predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    filters = train_filters(docs.where(~tx.held_out("doc_id", 5)))
    found = identify_languages(docs, filters)
    return found.select("doc_id", tx.held_out("doc_id", 5).alias("held_out"), "lang_pred", "score")
