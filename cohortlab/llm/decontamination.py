"""Finds passages of benchmark items in training texts and removes them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.session import materialize, ship_package

WINDOW = 10
#: A benchmark with more bytes of text is searched in several passes, each within this bound.
BROADCAST_BYTES = 16 << 20
#: Words are runs of digits, letters and characters beyond ASCII; A-Z is folded.
_TABLE = tx.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
_SPACED = np.where(_TABLE == 0, 32, _TABLE).astype(np.uint8)
_FILTER_BITS = 22
#: Holds the words hit so far while a text is searched for one part of the benchmark after the other.
_HITS = "_benchmark_hits"


@dataclass
class _Windows:
    """Windows of benchmark items of one length, sorted by hash, with a filter on the first hash bits."""

    size: int
    hashes: np.ndarray
    places: np.ndarray  # index into texts
    items: np.ndarray  # index into the item IDs
    texts: list[bytes]
    filter: np.ndarray


def _normal(mapped: np.ndarray) -> bytes:
    return b" ".join(mapped.tobytes().split())


def _item_windows(ids: list, texts: list) -> tuple[list[str | None], list[_Windows]]:
    data, offsets = tx.text_bytes(pa.array(texts, pa.string()))
    words, spaced = tx.split_words(data, offsets, _TABLE), _SPACED[data]
    owner, counts = words.owner, words.counts
    out = []
    for size in sorted({WINDOW} | {int(c) for c in counts if 0 < c < WINDOW}):
        hashes, at = tx.windows(words.hashes, words.first, size)
        keep = (counts[owner[at]] == size) | (size == WINDOW)
        hashes, at = hashes[keep], at[keep]
        order = np.argsort(hashes, kind="stable")
        hashes, at = hashes[order], at[order]
        if len(at):
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            spans = [_normal(spaced[words.starts[i]:words.ends[i + size - 1]]) for i in at]
            out.append(_Windows(size, hashes, np.arange(len(at)), owner[at], spans, bits))
    return [None if i is None else str(i) for i in ids], out


def _scan(texts: pa.Array, ids: list, sets: list[_Windows]):
    """Offsets and words of the texts, which words are hit, and the (text, item) pairs found."""
    data, offsets = tx.text_bytes(texts)
    words, spaced = tx.split_words(data, offsets, _TABLE), None
    owner = words.owner
    edge, pairs = np.zeros(len(owner) + 1, np.int64), set()
    for known in sets:
        hashes, at = tx.windows(words.hashes, words.first, known.size)
        maybe = np.flatnonzero(known.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        hashes, at = hashes[maybe], at[maybe]
        low, high = np.searchsorted(known.hashes, hashes), np.searchsorted(known.hashes, hashes, side="right")
        for i, begin, end in zip(at[low < high], low[low < high], high[low < high]):
            spaced = _SPACED[data] if spaced is None else spaced
            found = _normal(spaced[words.starts[i]:words.ends[i + known.size - 1]])
            same = [k for k in range(begin, end) if known.texts[k] == found]
            if same:
                edge[i] += 1
                edge[i + known.size] -= 1
                pairs.update((owner[i], ids[known.items[k]]) for k in same if ids[known.items[k]] is not None)
    return offsets, words, np.cumsum(edge[:-1]) > 0, pairs


def _search(docs: DataFrame, benchmark: DataFrame, work, last=None) -> DataFrame:
    """Passes the rows of ``docs`` through ``work(rows, windows)`` for each bounded part of the benchmark.

    For the last part, ``last`` takes the place of ``work`` if it is given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BROADCAST_BYTES) or 1
    for k in range(parts):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        known = spark.sparkContext.broadcast(_item_windows([r.item_id for r in part], [r.text for r in part]))

        step = last if last and k == parts - 1 else work

        def run(batches: Iterator[pa.RecordBatch], known=known, step=step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in tx.slices(batch, "text"):
                    yield step(rows, known.value)

        docs = docs.mapInArrow(run, docs.schema)
        if k < parts - 1:
            docs = materialize(docs)
    return docs


def _replace(rows: pa.RecordBatch, columns: dict[str, list | np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else rows.column(i) for i, f in enumerate(rows.schema)]
    return pa.RecordBatch.from_arrays(arrays, rows.schema.names)


def _with_earlier(hit: np.ndarray, words: tx.Words, earlier: pa.Array) -> np.ndarray:
    """Adds the words that earlier parts of the benchmark hit."""
    return hit | np.frombuffer(b"".join(x or bytes(n) for x, n in zip(earlier.to_pylist(), words.counts)), bool)


def _by_text(hit: np.ndarray, words: tx.Words) -> list[bytes | None]:
    return [hit[a:b].tobytes() if hit[a:b].any() else None for a, b in zip(words.first, words.first[1:])]


def _mark(rows: pa.RecordBatch, known: tuple) -> pa.RecordBatch:
    _, words, hit, pairs = _scan(rows.column("text"), *known)
    hit = _with_earlier(hit, words, rows.column("hit"))
    items = rows.column("items").to_pylist()
    for doc, item in pairs:
        items[doc].append(item)
    return _replace(rows, {
        "n_words": words.counts, "n_hit": np.bincount(words.owner, hit, rows.num_rows).astype(np.int64), "items": items,
        "hit": _by_text(hit, words)})


def _collect(rows: pa.RecordBatch, known: tuple) -> pa.RecordBatch:
    _, words, hit, _ = _scan(rows.column("text"), *known)
    return _replace(rows, {_HITS: _by_text(_with_earlier(hit, words, rows.column(_HITS)), words)})


def _cut(rows: pa.RecordBatch, known: tuple, most_hit: float) -> pa.RecordBatch:
    offsets, words, hit, _ = _scan(rows.column("text"), *known)
    hit = _with_earlier(hit, words, rows.column(_HITS))
    counts = np.bincount(words.owner, hit, rows.num_rows)
    if not hit.any():
        return rows
    texts = rows.column("text").to_pylist()
    for i in np.flatnonzero(counts):
        own = np.concatenate([[False], hit[words.first[i]:words.first[i + 1]], [False]])
        begins = words.starts[words.first[i] + np.flatnonzero(own[1:] & ~own[:-1])] - offsets[i]
        ends = words.ends[words.first[i] + np.flatnonzero(~own[1:] & own[:-1]) - 1] - offsets[i]
        text = texts[i].encode()
        texts[i] = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])).decode()
    new = _replace(rows, {"text": texts, "n_chars": [None if t is None else len(t) for t in texts]})
    return new.filter(pa.array(counts <= most_hit * words.counts))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Counts the words of each text that lie in a passage of a benchmark item.

    A passage is a window of 10 words of an item, or all words of a shorter item, compared
    without regard to case and punctuation. The windows are broadcast as a hash set, in
    parts of a bounded size; each hit is verified on its words. Returns one row for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``items``, the distinct IDs (as
    text) of the items found. A null text has no words; items with a null ID hit words but
    are not listed; an empty benchmark hits nothing.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
        F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    return _search(rows, benchmark, _mark).select("doc_id", "n_words", "n_hit", F.array_distinct("items").alias("items"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, most_hit: float = 0.5) -> DataFrame:
    """Cuts benchmark passages out of the texts, and drops documents that mostly consist of them.

    Keeps all columns; ``n_chars``, where there is one, follows a changed text. A document
    goes when more than ``most_hit`` of its words are hit. Null and clean texts stay as they are.
    The whole benchmark is searched for in the uncut text, whatever its size.
    """
    rows = docs.withColumn(_HITS, F.lit(None).cast("binary"))
    return _search(rows, benchmark, _collect, lambda rows, known: _cut(rows, known, most_hit)).drop(_HITS)


def document_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark passages found in every document: words hit, and the items as a count and a digest."""
    found = find_contamination(spark.read.parquet(f"{table_dir}/documents.parquet"), spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
