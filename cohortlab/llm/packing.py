"""Packs tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

import bisect
import functools
import os
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx
from cohortlab.session import ship_package

#: Context sizes, powers of two; the first is the longest window.
TIERS = (2048, 1024, 512, 256)
#: Sequences of a step group; each group gets long and short sequences alike.
GROUP = 32
END_ID = 1
#: Words whose tokens a worker keeps before it starts afresh, about 150 bytes each.
WORDS_KEPT = 1_000_000
#: A letter and the ASCII mark after it, which the tokenizer never joins; ``'`` and ``|`` can belong to longer
#: tokens, and some capitals get an accent in lower case that joins the mark.
_MARK_AFTER_LETTER = r"([\p{Ll}\p{Lo}])([!-&(-/:-@\[-`{}~])"
_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
           "offset bigint, context bigint, step_group bigint")


@functools.lru_cache(1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(1)
def _known_words(path: str) -> dict[str, bytes]:
    """Tokens of words that this worker has met, for one tokenizer, as packed 32-bit integers."""
    return {}


def tokenize(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token IDs of all texts in a row, and where each text begins.

    The tokenizer drops white space, never joins across it and ignores case, so each distinct
    lower-case word between blanks, without the marks behind it, is tokenized once. Texts with ``<|``
    keep their case, as that begins the tokenizer's special tokens.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _MARK_AFTER_LETTER, r"\1 \2"))
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    distinct, known = coded.dictionary.to_pylist(), _known_words(path)
    if len(known) > WORDS_KEPT:
        known.clear()
    new = [w for w in distinct if w not in known]
    known.update((w, array("I", x.ids).tobytes()) for w, x in zip(new, _tokenizer(path).encode_batch_fast(new, add_special_tokens=False)))
    found = [known[w] for w in distinct]
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    tokens = np.frombuffer(b"".join(found), np.uint32)
    sizes = lengths[codes]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(upto[-1]) - np.repeat(upto[:-1] - (np.cumsum(lengths) - lengths)[codes], sizes)
    first = words.offsets.to_numpy().astype(np.int64)
    return tokens[place], upto[first - first[0]]


def pack(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, np.ndarray]:
    """Places documents of the given lengths into sequences.

    Returns the pieces as rows of document, start, length, sequence and offset, and the context
    size of each sequence. Long documents first fill whole windows of the longest context. Then
    the longest rest left opens a window of the shortest context that holds it, and shorter rests
    fill the gap: always the longest that fits, or, if none does, the beginning of the shortest.
    So every window but the last is full.
    """
    longest = tiers[0]
    whole, rest = lengths // longest, lengths % longest
    doc = np.repeat(np.arange(len(lengths)), whole)
    begin = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * longest
    pieces = [np.stack([doc, begin, np.full(len(doc), longest), np.arange(len(doc)), np.zeros(len(doc), np.int64)], 1)]
    contexts = [longest] * len(doc)
    left = sorted((int(rest[d]), int(d), int(whole[d]) * longest) for d in np.flatnonzero(rest))
    placed = []
    while left:
        context, used = min(t for t in tiers if t >= left[-1][0]), 0
        while left and used < context:
            room = context - used
            fits = bisect.bisect_right(left, (room, sys.maxsize))
            n, d, start = left.pop(max(fits - 1, 0))
            if n > room:
                bisect.insort(left, (n - room, d, start + room))
                n = room
            placed.append((d, start, n, len(contexts), used))
            used += n
        contexts.append(context)
    return np.concatenate([*pieces, np.array(placed, np.int64).reshape(-1, 5)]), np.array(contexts, np.int64)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenizes the texts and packs them into sequences of at most 2048 tokens.

    ``tokenizer`` is the path of a tokenizer file, which every executor can read; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. It must, like that one, ignore case and white space. Each document ends with the ID 1; a null or
    empty text is that ID alone. Each partition packs its own documents, a bounded number of
    bytes at a time, so nothing is shuffled, and one sequence of each part may be short.
    Returns a row for each piece: its document and place there, its sequence and place there,
    the sequence's context size and step group, and with ``with_ids`` the token IDs. Step groups take
    the sequences of a tier in turn, so that all have about the same tokens and attention cost.
    Repeated rows are packed as documents of their own.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(docs.sparkSession)
    schema = _PIECES + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in tx.slices(batch, "text"):
                tokens, first = tokenize(part.column("text"), path)
                first = first + np.arange(len(first))  # each document gets its end
                ids = np.full(first[-1], END_ID, np.uint32)
                inside = np.ones(first[-1], bool)
                inside[first[1:] - 1] = False
                ids[inside] = tokens
                lengths = np.diff(first)
                pieces, contexts = pack(lengths)
                doc, start, length, sequence, offset = pieces.T
                begin, raw = first[doc] + start, ids.tobytes()
                groups = -(-len(contexts) // GROUP)
                turn = np.empty(len(contexts), np.int64)
                turn[np.argsort(-contexts, kind="stable")] = np.arange(len(contexts)) % groups
                columns = [
                    part.column("doc_id").take(pa.array(doc)), start, length,
                    np.fromiter((zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(begin, length)), np.int64, len(doc)),
                    lengths[doc], next_id + sequence, offset, contexts[sequence], next_id + turn[sequence]]
                if with_ids:
                    columns.append(pa.array([ids[a:a + n].astype(np.int32) for a, n in zip(begin, length)], pa.list_(pa.int32())))
                next_id += len(contexts)
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{table_dir}/documents.parquet"), with_ids=False)
