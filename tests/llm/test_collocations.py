"""Collocations against a version that counts every phrase in plain Python."""

from __future__ import annotations

import collections
import re

import pytest

from cohortlab.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, key string, phrase int"


def expected(docs, support, top=2000):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            counts[lang].update(tuple(piece[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(piece) - k + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        longer = collections.Counter()
        for p, a in frequent.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[inner] = max(longer[inner], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def found(docs, **settings):
    return sorted(map(tuple, collocations.collocations(docs, **settings).collect()))


@pytest.mark.parametrize("shard_bytes", [collocations.SHARD_BYTES, 300_000])
def test_equals_counting_all_phrases(spark, sf001, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    assert found(docs, support=6, top=500) == expected(rows, 6, 500)


def test_odd_rows(spark):
    texts = ["New York, new york new York.new york", "a b\ta  b c!a b c", None, "", " \n ", "été à été à été à", "x" * 100_000 + " y z y z y z"]
    rows = [(i % 3 or None, t, lang, "k", 1) for i, t in enumerate(texts * 2) for lang in ("en", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs, support=4) == expected([(r[1], r[2]) for r in rows], 4)
    assert found(docs.limit(0)) == found(spark.createDataFrame([], SCHEMA)) == []
