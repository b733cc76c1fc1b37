"""Joins documents whose word shingles overlap, by a prefix join over groups of alike documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.operators.components import connected_components
from cohortlab.session import materialize

SHINGLE = 5
#: Two documents are alike when their shingle sets share this many hundredths of their union.
PERCENT = 80
_CELLS_LOG2 = 20
_CHUNKS = 64
_MARK_BITS = 26
_ID_BYTES = 5


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and where each text's begin; a text of fewer words is one shingle."""
    data, offsets = tx.text_bytes(texts)
    words = tx.split_words(data, offsets, tx.LOWER_WORDS)
    parts = [tx.windows(words.hashes, words.first, SHINGLE)]
    counts, owner = words.counts, words.owner
    for size in range(1, SHINGLE):
        if (counts == size).any():
            hashes, at = tx.windows(words.hashes, words.first, size)
            whole = counts[owner[at]] == size
            parts.append((hashes[whole], at[whole]))
    hashes, at = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(at, kind="stable") if len(parts) > 1 else slice(None)
    return hashes[order], np.searchsorted(at[order], words.first)


def _summed(rows: DataFrame, combine, dtype) -> np.ndarray:
    """Combines the chunks of equally long arrays that tasks emit; only the result reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column("chunk").to_pylist(), batch.column("part").to_pylist()):
                values = np.frombuffer(part, dtype)
                total[k] = combine(total[k], values) if k in total else values
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["chunk", "part"])

    parts = {r.chunk: r.part for r in rows.repartition(_CHUNKS, "chunk").mapInArrow(run, rows.schema).collect()}
    return np.frombuffer(b"".join(parts[k] for k in sorted(parts)), dtype)


def _gather(rows: DataFrame, column: str, places, size: int, combine, dtype) -> np.ndarray:
    """An array of a fixed size that counts or marks the places of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            for part in tx.slices(batch, column) if column == "text" else [batch]:
                total = combine(total, places(part.column(column)))
        chunks = [x.tobytes() for x in np.split(total, _CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(chunks, pa.binary())], ["chunk", "part"])

    total = _summed(rows.select(column).mapInArrow(run, "chunk int, part binary"), combine, dtype)
    return total if len(total) else np.zeros(size, dtype)  # a table without partitions gives no chunks


def _count(texts: pa.Array) -> np.ndarray:
    hashes, _ = _shingles(texts)
    return np.bincount((hashes >> np.uint64(64 - _CELLS_LOG2)).astype(np.int64), minlength=1 << _CELLS_LOG2).astype(np.int32)


def shingle_sets(docs: DataFrame, ranks: Broadcast, wanted: Broadcast | None = None) -> DataFrame:
    """The shingle set of every text: ``doc_id``, size ``n``, digests of the set and of its size and prefix, and the prefix.

    Shingles are ordered by how common their sketch cell is, rare ones first. Two sets
    that are alike share a shingle of their prefixes. With ``wanted``, a bitmap of hashed
    IDs, only those documents are read, and the ``prefix`` is the whole set, packed.
    """

    def run(part: pa.RecordBatch) -> dict:
        if wanted is not None:
            ids = tx.mix(pc.fill_null(part.column("doc_id"), 0).to_numpy().astype(np.uint64)) >> np.uint64(64 - _MARK_BITS)
            part = part.filter(pa.array((wanted.value[ids >> np.uint64(3)] >> (ids & np.uint64(7)).astype(np.uint8) & 1).astype(bool)))
        hashes, first = _shingles(part.column("text"))
        rank = ranks.value[hashes >> np.uint64(64 - _CELLS_LOG2)].astype(np.uint64)
        hashes = (rank << np.uint64(58)) | (hashes & np.uint64((1 << 58) - 1))
        sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
        out = {"doc_id": part.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64)}
        if wanted is not None:
            return out | {"members": pa.array([np.sort(s & np.uint64((1 << 8 * _ID_BYTES) - 1)).view(np.uint8).reshape(-1, 8)[:, :_ID_BYTES].tobytes() for s in sets], pa.binary())}
        prefixes = [s[:len(s) - (PERCENT * len(s) + 99) // 100 + 1] if len(s) else s for s in sets]
        digest = lambda *x: hashlib.md5(b"".join(x), usedforsecurity=False).digest()
        return out | {
            "set_id": pa.array([digest(s.tobytes()) for s in sets], pa.binary()),
            "group_id": pa.array([digest(len(s).to_bytes(8, "little"), p.tobytes()) for s, p in zip(sets, prefixes)], pa.binary()),
            "prefix": pa.array([p.view(np.int64) for p in prefixes], pa.list_(pa.int64()))}

    schema = "doc_id bigint, n bigint, " + ("members binary" if wanted is not None else "set_id binary, group_id binary, prefix array<bigint>")
    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string"}, run, schema)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose sets, compared exactly, are alike."""
    unpack = lambda raw: np.pad(np.frombuffer(raw, np.uint8).reshape(-1, _ID_BYTES), ((0, 0), (0, 8 - _ID_BYTES))).view(np.uint64).ravel()
    for batch in batches:
        last, known = None, None
        keep = []
        for x, y in zip(batch.column("members_a"), batch.column("members_b")):
            x, y = x.as_buffer(), y.as_buffer()
            if last is None or not last.equals(y):
                last, known = y, unpack(y)
            values = unpack(x)
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            both = int((known[at] == values).sum())
            keep.append(100 * both >= PERCENT * (len(values) + len(known) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(docs: DataFrame, ranks: Broadcast, pairs: DataFrame) -> DataFrame:
    """Of candidate pairs ``a``, ``b`` of document IDs, those whose whole sets are alike."""
    pairs = materialize(pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))

    def mark(column: pa.Array) -> np.ndarray:
        at = tx.mix(column.to_numpy().astype(np.uint64)) >> np.uint64(64 - _MARK_BITS)
        bits = np.zeros(1 << (_MARK_BITS - 3), np.uint8)
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return bits

    marks = _gather(ids, "id", mark, 1 << (_MARK_BITS - 3), np.bitwise_or, np.uint8)
    sets = shingle_sets(docs, ranks, docs.sparkSession.sparkContext.broadcast(marks)).select("doc_id", "members")
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("members").alias(f"members_{c}"))
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_alike, "a bigint, b bigint"))


def _possible(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of groups that can be alike, given how many prefix shingles they have in ``common``.

    Of the two prefixes, the one that ends first in the order of shingles lies wholly in the
    part of the order that both cover, so its other shingles are missing from the partner.
    """
    of = lambda c: groups.select(F.col("grp").alias(c), F.col("n").alias(f"n_{c}"), F.col("top").alias(f"top_{c}"))
    n = F.when(F.col("top_a") <= F.col("top_b"), F.col("n_a")).otherwise(F.col("n_b"))
    most = F.least(F.ceil(n * PERCENT / 100) - 1 + F.col("common"), "n_a", "n_b")
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    return both.where((100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b", "common")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Finds the groups of documents that share 80 % or more of their five-word shingles, linked directly or through others.

    Returns for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ID that links reach. Texts of fewer than five words are one shingle; null and
    empty texts have none and link with nothing. Rows that share an ID count as one document with several
    texts. Rows without an ID link with nothing and have no component.

    Documents of equal sets count once. Those with the same size and prefix (the rarest
    fifth of the shingles) form a group, and groups that share a prefix shingle are
    candidates. First each group is compared with the best partner among the first groups of its
    shingles, and each member with its group. That links dense clusters with few comparisons. Then
    all remaining candidates that aren't linked yet are expanded to members and compared, so no link is lost.
    There, the first shingle that two alike sets share leaves enough of both behind it to reach the
    similarity, and lies in the first ninth of at least one of them; other pairs are never made.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tx.ship_package(spark)
    counts = _gather(docs, "text", _count, 1 << _CELLS_LOG2, np.add, np.int32)
    ranks = np.ceil(2 * np.log2(np.maximum(counts, 1) / max(counts.min(), 1)))
    ranks = spark.sparkContext.broadcast(ranks.clip(0, 31).astype(np.uint8))
    sets = materialize(shingle_sets(docs, ranks))

    full = sets.where("n > 0 AND doc_id IS NOT NULL")
    distinct = full.groupBy("set_id").agg(
        F.min("doc_id").alias("member"), F.min("group_id").alias("group_id"), F.min("n").alias("n"), F.min(F.element_at("prefix", -1)).alias("top"))
    groups = distinct.groupBy("group_id").agg(F.min("member").alias("grp"))
    members = materialize(distinct.join(groups, "group_id").select("grp", "member", "n", "top"))
    firsts = members.where("grp = member").drop("member")
    keys = full.join(firsts.select(F.col("grp").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("grp"), F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    same = Window.partitionBy("shingle")
    shared = materialize(keys.withColumn("first", F.min("grp").over(same)).withColumn("last", F.max("grp").over(same)).where("first < last").drop("last"))

    hubs = shared.where("grp > first").groupBy(F.col("grp").alias("a"), F.col("first").alias("b")).agg(F.count("*").alias("common"))
    best = hubs.groupBy("a").agg(F.max(F.struct("common", -F.col("b"))).alias("best")).select("a", (-F.col("best.col2")).alias("b"), "best.common")
    best = _possible(best, firsts).select("a", "b")
    links = _verified(docs, ranks, members.where("member > grp").select(F.col("member").alias("a"), F.col("grp").alias("b")).union(best))
    linked = connected_components(links, "a", "b")

    known = members.join(linked.withColumnRenamed("node", "member"), "member", "left").select("grp", "member", F.coalesce("component", "member").alias("component"))
    known = materialize(known)
    spread = known.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_keys = shared.join(spread, "grp")
    open_keys = open_keys.withColumn("least", F.min("low").over(same)).withColumn("most", F.max("high").over(same)).where("least < most")
    open_keys = open_keys.select("shingle", "grp", "n", "place", "low", "high")
    open_keys = open_keys.withColumn("early", (100 + PERCENT) * F.col("place") <= (100 - PERCENT) * F.col("n"))
    x, y = open_keys.where("early").alias("x"), open_keys.alias("y")
    apart = (F.col("x.low") != F.col("y.low")) | (F.col("x.low") != F.col("x.high")) | (F.col("y.low") != F.col("y.high"))
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    once = (F.col("x.grp") != F.col("y.grp")) & (~F.col("y.early") | (F.col("x.grp") > F.col("y.grp")))
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("x.n") + F.col("y.n"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & once & apart & enough)
    candidates = pairs.select(F.greatest("x.grp", "y.grp").alias("a"), F.least("x.grp", "y.grp").alias("b")).distinct()
    inside = spread.where("low < high").select(F.col("grp").alias("a"), F.col("grp").alias("b"))
    of = lambda c: known.select(F.col("grp").alias(c), F.col("member").alias(f"member_{c}"), F.col("component").alias(f"component_{c}"))
    pairs = candidates.union(inside).join(of("a"), "a").join(of("b"), "b").where("component_a != component_b AND (a != b OR member_a > member_b)")
    more = _verified(docs, ranks, pairs.select(F.col("member_a").alias("a"), F.col("member_b").alias("b")))

    found = connected_components(links.union(more), "a", "b").select(F.col("node").alias("member"), "component")
    own = full.select("doc_id", "set_id").join(distinct.select("set_id", "member"), "set_id").join(found, "member", "left")
    own = own.groupBy("doc_id").agg(F.min(F.coalesce("component", "member")).alias("component"))
    return sets.join(own, "doc_id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shingle count and group of similar documents of every document."""
    return similar_documents(spark.read.parquet(f"{table_dir}/documents.parquet"))
