"""Aligns the tokens that two tokenizers make of the same texts.

Words repeat far more often than texts. So texts are cut wherever neither tokenizer has a token that
goes on, and each distinct stretch between two cuts is tokenized and aligned once.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.llm.sparse import Rows, incidence, product
from cohortlab.session import materialize

#: Characters of aligned stretches that a worker keeps before it starts afresh.
CHARACTERS_KEPT = 5_000_000
_COUNTS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_shared bigint, groups string, groups_sha256 string"
_TEXTS, _ALIGNED = f"{_COUNTS}, links binary", f"{_COUNTS}, n_links bigint, n_best bigint, count_sum bigint"


def _neighbours(tokens: Sequence[bytes]) -> np.ndarray:
    """Which bytes follow each other inside some token."""
    flat = np.frombuffer(b"".join(tokens), np.uint8)
    found, inside = np.zeros((256, 256), bool), np.ones(len(flat), bool)
    inside[np.cumsum(list(map(len, tokens))) - 1] = False
    at = np.flatnonzero(inside[:-1])
    found[flat[at], flat[at + 1]] = True
    return found


class _ByteLevel:
    """A byte-level tokenizer file; tokens write each byte as a printable character."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task of its own
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = self.model.get_vocab()
        self.bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        self.joins = _neighbours(self.bytes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]


class _Pieces:
    """A sentence-piece model, which writes a blank as U+2581 and puts one before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in zip(ids, map(self.model.id_to_piece, ids))]
        self.joins = _neighbours(self.bytes)
        # If no token goes across a line end, one keeps the model's own blank away from a stretch.
        self.lead = 0 if self.joins[10].any() or self.joins[:, 10].any() else len(self.model.encode("\n"))
        if not self.lead:
            self.joins[:] = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        ready = [f"\n{x}" for x in texts] if self.lead else [x[1:] for x in texts]
        return [x[self.lead:] for x in self.model.encode(ready, num_threads=1)]


@functools.lru_cache(4)
def tokenizer(path: str) -> _ByteLevel | _Pieces:
    """Encodes whole texts that begin with a blank, or stretches of them; ``bytes`` has the bytes of each token."""
    return _Pieces(path) if path.endswith(".model") else _ByteLevel(path)


@dataclass
class Alignment:
    """Aligned stretches of text: stretch i has the links ``first[i]:first[i + 1]`` of token IDs ``a`` and ``b``."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_overlaps: np.ndarray
    n_shared: np.ndarray
    groups: np.ndarray
    n_groups: np.ndarray
    a: np.ndarray
    b: np.ndarray

    @property
    def stretch(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.good)), self.n_groups)

    def joined(self, other: Alignment) -> Alignment:
        return Alignment(*(np.concatenate([getattr(x, f.name) for x in (self, other)]) for f in fields(self)))

    def take(self, at: np.ndarray) -> Alignment:
        sizes, first = self.n_groups[at], np.cumsum(self.n_groups) - self.n_groups
        links = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first[at], sizes)
        return Alignment(*(getattr(self, f.name)[links if f.name in "ab" else at] for f in fields(self)))


def _by_byte(ids: list[list[int]], path: str) -> tuple[np.ndarray, np.ndarray, Rows]:
    """All token IDs in a row, the number of tokens of each stretch, and the incidence matrix of tokens and bytes."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for x in ids for i in x), np.int64, sizes.sum())
    lengths = np.fromiter(map(len, tokenizer(path).bytes), np.int64)[flat]
    first = np.concatenate([[0], np.cumsum(lengths)])
    return flat, sizes, incidence(first, np.arange(first[-1]), int(first[-1]))


def align(stretches: list[str], path_a: str, path_b: str) -> Alignment:
    """Aligns both tokenizers' tokens of each stretch; those whose bytes one of them doesn't give back aren't ``good``.

    With matrices A and B of tokens and the bytes they cover, the entries of A times B transposed are the
    overlapping pairs. Those that end together are the links, and cut the tokens into groups. The matrix of
    A's tokens and groups, times the number of B's tokens in each group, counts the pairs that share a group.
    """
    good, encoded, raw = np.ones(len(stretches), bool), [], [x.encode() for x in stretches]
    for path in (path_a, path_b):
        model = tokenizer(path)
        encoded.append(model.encode(stretches))
        good &= np.fromiter((b"".join([model.bytes[i] for i in x]) == y for x, y in zip(encoded[-1], raw)), bool, len(raw))
    (a, n_a, bytes_a), (b, n_b, bytes_b) = (_by_byte([x if ok else [] for x, ok in zip(ids, good)], path)
                                            for ids, path in zip(encoded, (path_a, path_b)))
    stretch = np.repeat(np.arange(len(stretches)), n_a)

    overlap = product(bytes_a, bytes_b.transposed())
    at_a, at_b = overlap.owner, overlap.columns
    together = bytes_a.first[at_a + 1] == bytes_b.first[at_b + 1]
    last_a, last_b = at_a[together], at_b[together]  # the last tokens of each group
    n = len(last_a)
    group = lambda last, size: np.searchsorted(last, np.arange(size))
    in_groups = incidence(np.arange(len(a) + 1), group(last_a, len(a)), n)
    counts_b = np.bincount(group(last_b, len(b)), minlength=n)
    shared = product(in_groups, Rows(np.arange(n + 1), np.zeros(n, np.int64), counts_b, 1)).values

    text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    ends_a, ends_b = [0, *(last_a + 1).tolist()], [0, *(last_b + 1).tolist()]
    shown = [f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}" for i, j, k, m in zip(ends_a, ends_a[1:], ends_b, ends_b[1:])]
    count = lambda owner, weights=None: np.bincount(owner, weights, len(stretches)).astype(np.int64)
    n_groups = count(stretch[last_a])
    ends = np.cumsum(n_groups).tolist()
    groups = np.array([";".join(shown[i:j]) for i, j in zip([0, *ends], ends)], object)
    return Alignment(good, n_a, n_b, count(stretch[at_a]), count(stretch, shared), groups, n_groups, a[last_a], b[last_b])


@dataclass
class _Memory:
    """Stretches that this worker has aligned, and their places in ``found``."""

    places: dict[str, int] = field(default_factory=dict)
    found: Alignment | None = None
    characters: int = 0


@functools.lru_cache(1)
def _memory(path_a: str, path_b: str) -> _Memory:
    return _Memory()


@dataclass
class _Slice:
    """Aligned texts: text i consists of the distinct stretches ``codes[first[i]:first[i + 1]]``; ``valid`` texts have tokens."""

    found: Alignment
    codes: np.ndarray
    first: np.ndarray
    valid: np.ndarray


def _align_texts(texts: pa.Array, path_a: str, path_b: str) -> _Slice:
    data, offsets = tx.text_bytes(pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), ""))
    # Only behind visible ASCII characters: what a tokenizer makes of blanks can depend on the next character.
    apart = ~(tokenizer(path_a).joins | tokenizer(path_b).joins)
    apart[:33] = apart[127:] = False
    cut = np.concatenate([[True], apart[data[:-1], data[1:]]])
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
    codes, first = coded.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)

    stretches, memory = coded.dictionary.to_pylist(), _memory(path_a, path_b)
    if memory.characters > CHARACTERS_KEPT:
        memory.places, memory.found, memory.characters = {}, None, 0
    new = [x for x in stretches if x not in memory.places]
    if new:
        memory.places.update(zip(new, range(len(memory.places), len(memory.places) + len(new))))
        memory.characters += sum(map(len, new))
        memory.found = memory.found.joined(align(new, path_a, path_b)) if memory.found else align(new, path_a, path_b)
    found = memory.found.take(np.fromiter(map(memory.places.__getitem__, stretches), np.int64, len(stretches)))
    return _Slice(found, codes, first, (np.diff(offsets) > 1) & np.logical_and.reduceat(found.good[codes], first[:-1]))


def _link_type(path_a: str, path_b: str) -> np.dtype:
    """The smallest number that holds a pair of token IDs, ``a`` times the size of B's vocabulary plus ``b``."""
    return np.min_scalar_type(len(tokenizer(path_a).bytes) * len(tokenizer(path_b).bytes))


def _map_batches(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch)
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in map(out.get, names)], names)

    return rows.mapInArrow(run, schema)


def aligned_texts(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = False) -> DataFrame:
    """Tokens, groups and links of every text. ``links`` packs the ID pairs that end together; ``groups`` is null unless asked for."""
    kind = _link_type(path_a, path_b)

    def describe(part: pa.RecordBatch) -> dict:
        aligned = _align_texts(part.column("text"), path_a, path_b)
        found, codes, first, valid = aligned.found, aligned.codes, aligned.first, aligned.valid
        out = {c: np.where(valid, np.add.reduceat(getattr(found, c)[codes], first[:-1]), 0) for c in ("n_a", "n_b", "n_groups", "n_overlaps", "n_shared")}
        shown = found.groups[codes]
        groups = [";".join(shown[i:j]) if ok else "" for i, j, ok in zip(first.tolist(), first[1:].tolist(), valid.tolist())]
        hashes = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]
        linked = found.take(codes[np.repeat(valid, np.diff(first))])
        links = (linked.a * len(tokenizer(path_b).bytes) + linked.b).astype(kind)
        ends = np.concatenate([[0], np.cumsum(out["n_groups"])]) * kind.itemsize
        return out | {"doc_id": part.column("doc_id"), "groups": pa.array(groups if with_groups else [None] * len(groups), pa.string()), "groups_sha256": pa.array(hashes, pa.string()),
                      "links": pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(links)])}

    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string"}, describe, _TEXTS)


def pair_counts(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each pair of token IDs is linked in all texts: columns ``pair`` and ``n``."""

    def count(batch: pa.RecordBatch) -> dict:
        pairs, n = np.unique(tx.text_bytes(batch.column("links"))[0].view(kind), return_counts=True)
        return {"pair": pairs.astype(np.int64), "n": n}

    return _map_batches(aligned.select("links"), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def align_documents(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = False) -> DataFrame:
    """Aligns the tokens of tokenizer A (a byte-level ``.json``) and B (a sentence-piece ``.model``) in every text.

    Both read the text behind a blank. Byte places where tokens of both end cut them into groups. ``groups`` lists the
    IDs, like ``a1,a2|b1;a3|b2,b3``, if asked for, and ``groups_sha256`` is its hash. ``n_links`` counts the pairs that end together, ``n_overlaps`` those
    with a byte in common, and ``n_shared`` those in one group. ``count_sum`` adds up how often the links' ID pairs are linked in all
    texts; ``n_best`` counts the links whose pair is the most frequent one of its B token.

    Texts that are null, empty, or not given back by the bytes of A's or B's tokens have zeros and empty strings.
    Null and repeated IDs stay as they are; other columns are not read. The counts of all pairs go to every task: two
    tokens that end together are equal or one ends like the other, so there are at most as many pairs as bytes in both vocabularies.
    """
    kind, size_b = _link_type(path_a, path_b), len(tokenizer(path_b).bytes)
    aligned = materialize(aligned_texts(docs, path_a, path_b, with_groups))
    counted = pair_counts(aligned, kind).sort("pair").toArrow()
    pairs, n = (counted.column(c).to_numpy() for c in ("pair", "n"))
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, n)
    known = docs.sparkSession.sparkContext.broadcast((pairs.astype(kind), n, n == highest[pairs % size_b]))

    def score(batch: pa.RecordBatch) -> dict:
        pairs, n, best = known.value
        data, ends = tx.text_bytes(batch.column("links"))
        at = np.searchsorted(pairs, data.view(kind))
        ends = ends // kind.itemsize
        sums = {name: np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends]) for name, x in (("n_best", best), ("count_sum", n))}
        return dict(zip(batch.schema.names, batch.columns)) | sums | {"n_links": batch.column("n_groups")}

    return _map_batches(aligned, score, _ALIGNED)


def document_alignments(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut each document, and how usual its links of tokens are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_documents(spark.read.parquet(f"{table_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.drop("groups")
