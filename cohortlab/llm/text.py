"""Words and hashes of Arrow text columns, computed with numpy on the raw UTF-8 bytes.

The operators of this package read texts inside Spark tasks through ``map_texts``. It
hands over small slices, so memory depends on the longest text, not on the partition.
Hashes have 64 bits and are the same in every process; two different words or windows
share one with a chance of about 1 in 10**19, which the operators accept as equality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ship_package

SLICE_BYTES = 4 << 20
_SPACES = b" \t\n\v\f\r"
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes = _SPACES, lower: bool = False) -> np.ndarray:
    """Maps each byte to itself, or to 0 where it separates words; ``lower`` folds A-Z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


WORDS = byte_table()
LOWER_WORDS = byte_table(lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (or binary values) in a row, and the offsets where each begins; null is empty."""
    texts = pc.fill_null(texts, pa.scalar("").cast(texts.type)).cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes; the runs follow each other in ``data`` and none is empty."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(first, lengths)
    values = powers[place]
    values *= _BYTE_CODES[data]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """All words of a slice of texts: text i has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORDS) -> Words:
    """Splits the texts at the bytes that ``table`` maps to 0; ``starts`` and ``ends`` are byte places."""
    mapped = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    begins = inside[1:] & ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]  # words that two texts would share
    begins[joined] = True
    ends = ~inside[1:] & inside[:-1]
    ends[joined] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(hash_runs(mapped[mapped != 0], stops - starts), starts, stops, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words that lie within one text, and the word where each begins."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    within = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n) >= size
    return mix(total[within]), np.flatnonzero(within)


def slices(batch: pa.RecordBatch, text_column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into parts of about ``limit`` bytes of text; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += int(size)
    if begin < batch.num_rows:
        yield batch.slice(begin)


def map_texts(docs: DataFrame, columns: dict[str, str], work: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Runs ``work`` on slices of the named columns, cast to the given types; ``text`` must be one of them.

    ``work`` returns the output columns as arrays. Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = work(part)
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in map(out.get, names)], names)

    return docs.select(*(F.col(c).cast(t).alias(c) for c, t in columns.items())).mapInArrow(run, schema)


def held_out(doc_id: str, folds: int):
    """Whether a document belongs to the fold kept for testing: the CRC-32 of its ID as text is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
