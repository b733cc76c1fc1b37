"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import text as tx

LENGTHS = (5, 6, 7, 8, 9, 10)
#: Largest share of a text's word characters that may lie inside repeated sequences of each length.
LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.30
_BASE_WINDOW = 8

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, dup_line_share double, "
          + ", ".join(f"dup_{n}gram_share double" for n in LENGTHS))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every value that occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _measure(part: pa.RecordBatch) -> dict:
    data, offsets = tx.text_bytes(part.column("text"))
    n_docs = part.num_rows
    words = tx.split_words(data, offsets)
    owner, n_words = words.owner, words.counts
    upto = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
    chars = upto[words.ends] - upto[words.starts]
    by_doc = lambda values, of=owner: np.bincount(of, values, n_docs)
    word_chars = by_doc(chars)
    symbol = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))])
    out = {"doc_id": part.column("doc_id"), "n_words": n_words, "word_chars": word_chars.astype(np.int64),
           "n_symbols": np.diff(symbol[offsets])}
    share = lambda covered: np.divide(covered, word_chars, out=np.zeros(n_docs), where=word_chars > 0)

    # A longer window can only repeat where the shorter one at its start does.
    salt = tx.mix(np.arange(1, n_docs + 1, dtype=np.uint64))
    candidates = None
    for size in LENGTHS:
        keys, at = tx.windows(words.hashes, words.first, size)
        if candidates is not None:
            keep = candidates[at]
            keys, at = keys[keep], at[keep]
        at = at[_repeated(keys ^ salt[owner[at]])]
        candidates = np.zeros(len(owner), bool)
        candidates[at] = True
        edge = np.zeros(len(owner) + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + size, -1)
        covered = np.cumsum(edge[:-1]) > 0
        out[f"dup_{size}gram_share"] = share(by_doc(chars * covered))
        if size == _BASE_WINDOW:
            out["n_repeat_words"] = by_doc(covered).astype(np.int64)

    # Lines: runs between line feeds; only lines with a word count.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))[:len(starts)]
    line_words = np.diff(np.searchsorted(words.starts, np.append(starts, len(data))))
    lengths = stops - starts - (data[stops - 1] == 10)
    full = line_words > 0
    starts, lengths = starts[full], lengths[full]
    line_owner = np.searchsorted(offsets, starts, side="right") - 1
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[starts + lengths] -= 1
    hashes = tx.hash_runs(data[np.cumsum(edge[:-1]) > 0], lengths) ^ salt[line_owner]
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order][1:] == hashes[order][:-1]
    out["n_dup_lines"] = by_doc(again, line_owner).astype(np.int64)
    in_word = np.concatenate([[0], np.cumsum(chars)])
    line_chars = (in_word[np.searchsorted(words.starts, starts + lengths)] - in_word[np.searchsorted(words.starts, starts)])
    out["dup_line_share"] = share(by_doc(line_chars * again, line_owner))

    failed = (n_words < 20) | (100 * out["n_repeat_words"] > 30 * n_words)
    too_much = out["dup_line_share"] > LINE_LIMIT
    for size in LENGTHS:
        too_much |= out[f"dup_{size}gram_share"] > LIMITS[size]
    return out | {"base_failed": failed, "kept": ~failed & ~too_much}


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measures repetition in every text and says which texts to keep.

    Rolling hashes of word sequences of 5 to 10 words find those that occur twice or more
    in a text; the shares give the word characters inside them, and inside lines equal to an
    earlier line. A text is dropped with fewer than 20 words, with over 30 % of its words in
    repeated sequences of 8, or with a share above ``LIMITS`` or ``LINE_LIMIT``.
    A null or empty text has no words and is dropped. Repeated rows each give a row. Reads
    ``doc_id`` and ``text`` only; no shuffle.
    """
    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string"}, _measure, SCHEMA)


def document_repetition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repetition measures and keep decision of every document."""
    return repetition_rules(spark.read.parquet(f"{table_dir}/documents.parquet"))
