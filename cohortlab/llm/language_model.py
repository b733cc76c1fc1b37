"""Scores documents with an n-gram model of the whole corpus that is spread over the cluster."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.llm.ngram_trie import NgramTrie
from cohortlab.session import materialize

#: Hashes of the end of a text and of what stands before its first word.
_END, _START = np.uint64(0x8F3D91E7A55C1B01), np.uint32(1)
#: Tokens whose counts and probabilities one task holds at a time, about.
PART_TOKENS = 3_000_000
_BATCH_BYTES, _BATCH_DOCS = 24 << 20, 60_000
_QUERY = 1 << 20
_SUMS = np.dtype([("doc", np.uint16), ("tokens", np.uint32), ("known", np.uint32), ("base", np.float64), ("score", np.float64)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and where each text's begin."""
    data, offsets = tx.text_bytes(texts)
    words = tx.split_words(data, offsets, tx.LOWER_WORDS)
    first = words.first + np.arange(len(words.first))
    tokens, inside = np.full(first[-1], _END), np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes
    return tokens, first


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, added up over some slices at a time."""
    held, size = [], 0

    def combined() -> pa.RecordBatch:
        words, counts = map(np.concatenate, zip(*held))
        words, place = np.unique(words, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(place, counts).astype(np.int64))], ["word", "n"])

    for batch in batches:
        for part in tx.slices(batch, "text"):
            held.append(np.unique(_tokens(part.column("text"))[0], return_counts=True))
            size += len(held[-1][0])
            if size > PART_TOKENS:
                yield combined()
                held, size = [], 0
    if held:
        yield combined()


def _width(parts: int) -> int:
    """Sort keys of one part; the last part takes the few beyond."""
    return (2**64 - 1) // parts


def _deal(tokens: np.ndarray, before: np.ndarray, parts: int, common: np.ndarray) -> np.ndarray:
    """Sort keys that bring equal words together and deal them to parts; very common words go to several parts, by the word before."""
    width = np.uint64(_width(parts))
    keys = tokens.copy()
    many = np.isin(tokens, common)
    spread = tx.mix(before[many].astype(np.uint64) + tokens[many])
    keys[many] = np.minimum(spread // width, np.uint64(parts - 1)) * width + tokens[many] % width
    return keys


def _pack_ids(ids: pa.ChunkedArray) -> bytes:
    """IDs of 8 bytes each, then a byte for each that says whether it is null."""
    return pc.fill_null(ids, 0).to_numpy().tobytes() + ids.is_null().to_numpy().tobytes()


def _unpack_ids(packed: bytes) -> pa.Array:
    n = len(packed) // 9
    return pa.array(np.frombuffer(packed, np.int64, n), mask=np.frombuffer(packed, bool, n, 8 * n))


def _send(parts: int, common: np.ndarray):
    """Packs the tokens of some documents at a time into a row for each part."""
    names = ["part", "batch", "docs", "learned", "words", "runs", "before", "owners"]

    def flush(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        learn = table.column("learn").to_numpy()
        table = table.take(pa.array(np.argsort(~learn, kind="stable")))  # documents to learn from come first
        pieces = [_tokens(part.column("text")) for b in table.to_batches() for part in tx.slices(b, "text")]
        tokens = np.concatenate([t for t, _ in pieces])
        owners = np.repeat(np.arange(table.num_rows, dtype=np.uint16), np.concatenate([np.diff(f) for _, f in pieces]))
        before = np.empty(len(tokens), np.uint32)
        before[1:] = tokens[:-1] >> np.uint64(32)
        before[np.flatnonzero(np.diff(owners, prepend=-1) != 0)] = _START
        keys = _deal(tokens, before, parts, common)
        order = np.argsort(keys, kind="stable")
        keys, tokens, before, owners = keys[order], tokens[order], before[order], owners[order]
        edges = np.searchsorted(keys, np.array([k * _width(parts) for k in range(parts)], np.uint64)).tolist() + [len(keys)]
        rows = [(number % parts, number, _pack_ids(table.column("doc_id")), None, None, None, None, None)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                starts = np.flatnonzero(np.concatenate([[True], tokens[a + 1:b] != tokens[a:b - 1]]))
                runs = np.diff(np.append(starts, b - a)).astype(np.uint32)
                rows.append((k, number, None, int(learn.sum()), tokens[a:b][starts].tobytes(), runs.tobytes(), before[a:b].tobytes(), owners[a:b].tobytes()))
        types = [pa.int32(), pa.int64(), pa.binary(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in tx.slices(batch, "text"):
                if held and (size + part.nbytes > _BATCH_BYTES or sum(p.num_rows for p in held) + part.num_rows > _BATCH_DOCS):
                    yield flush(held, number)
                    number, held, size = number + 1, [], 0
                held.append(part)
                size += part.get_total_buffer_size() if part.num_rows == batch.num_rows else part.nbytes
        if held:
            yield flush(held, number)

    return run


def _score_part(rows: list[dict], total: float, common: dict[int, int]) -> Iterator[tuple[int, None, bytes]]:
    """Builds the trie of one part of the vocabulary and scores all tokens of that part."""
    array = lambda name, dtype: [np.frombuffer(r[name], dtype) for r in rows]
    words, runs, before, owners = array("words", np.uint64), array("runs", np.uint32), array("before", np.uint32), array("owners", np.uint16)
    learn = [o < r["learned"] for o, r in zip(owners, rows)]
    with tempfile.TemporaryDirectory(prefix="ngrams-") as folder:
        seen = np.concatenate([np.repeat(w, n)[keep] for w, n, keep in zip(words, runs, learn)])
        NgramTrie.save(NgramTrie.build(seen, np.concatenate([b[keep] for b, keep in zip(before, learn)]), total, common), folder)
        del seen
        trie = NgramTrie.open(folder)
        for row, word, run, context, owner in zip(rows, words, runs, before, owners):
            nodes, counts = trie.count(word)
            counts = np.where(np.isin(word, list(common)), [common.get(int(w), 0) for w in word], counts) if common else counts
            nodes, counts = np.repeat(nodes, run), np.repeat(counts, run)
            score = np.concatenate([trie.numerators(nodes[i:i + _QUERY], counts[i:i + _QUERY], context[i:i + _QUERY]) for i in range(0, len(nodes), _QUERY)])
            score -= np.log10(counts + NgramTrie.PRIOR)  # the word's share as the one before the next
            tokens = np.bincount(owner)
            docs = np.flatnonzero(tokens)
            out = np.empty(len(docs), _SUMS)
            out["doc"], out["tokens"], out["known"] = docs, tokens[docs], np.bincount(owner, counts > 0)[docs]
            out["base"], out["score"] = np.bincount(owner, np.log10((counts + 0.1) / total))[docs], np.bincount(owner, score)[docs]
            yield row["batch"], None, out.tobytes()


def _score(total: float, common: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["batch", "docs", "sums"])
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["docs"] is not None:
                    yield pack([(row["batch"], row["docs"], None)])
                    continue
                if held and held[0]["part"] != row["part"]:
                    yield pack(_score_part(held, total, common))
                    held = []
                held.append(row)
        if held:
            yield pack(_score_part(held, total, common))

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the parts' sums of each batch of documents; rows come sorted by batch, its documents first."""
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    ids, sums = None, {}
    result = lambda: pa.RecordBatch.from_arrays([ids, *(pa.array(sums[k]) for k in ("tokens", "known", "base", "score"))], names)
    for batch in batches:
        for docs, values in zip(batch.column("docs").to_pylist(), batch.column("sums").to_pylist()):
            if docs is not None:
                if ids is not None:
                    yield result()
                ids = _unpack_ids(docs)
                sums = {k: np.zeros(len(ids), t) for k, t in (("tokens", np.int64), ("known", np.int64), ("base", float), ("score", float))}
            else:
                values = np.frombuffer(values, _SUMS)
                for k, total in sums.items():
                    total[values["doc"]] += values[k]
    if ids is not None:
        yield result()


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under a bigram model of the texts where ``learn`` is true.

    Returns for each row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (each word by its own share) and
    ``score`` (each word after the one before). A null text is only its end. Null and repeated IDs stay as they are.

    The model grows with the corpus, so no task or executor holds all of it. The words are dealt to
    parts; a part gets each of its words with the word before it from all texts, builds its piece of
    the trie from those to learn from, and scores all. A text's score is the sum over parts. Very common words are
    split over several parts by the word before them; their counts, of which there are few, are broadcast.
    """
    tx.ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = rows.where("learn").select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = -(-tokens // PART_TOKENS) or 1
    common = {r.word % 2**64: r.n for r in counts.where(F.col("n") * 8 * parts > tokens).collect()} if parts > 1 else {}
    total = tokens + 0.1 * (distinct + 1)

    sent = rows.mapInArrow(_send(parts, np.array(list(common), np.uint64)), "part int, batch bigint, docs binary, learned int, words binary, runs binary, before binary, owners binary")
    scored = sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_score(total, common), "batch bigint, docs binary, sums binary")
    by_batch = scored.repartition("batch").sortWithinPartitions("batch", F.col("docs").isNull())
    found = by_batch.mapInArrow(_add_up, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    found = score_documents(docs, ~tx.held_out("doc_id", 10))
    return found.select("doc_id", tx.held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
