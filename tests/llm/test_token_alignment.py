"""Token alignment against a walk over both tokenizers' tokens of each whole text."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from cohortlab.llm import sparse, token_alignment

SCHEMA = "doc_id bigint, text string, n_a string"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected(rows, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = (token_alignment.tokenizer(p).bytes for p in paths)
    found, counts = [], collections.Counter()
    for doc_id, text in rows:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if any(b"".join(x[i] for i in ids) != f" {text}".encode() for x, ids in ((a_bytes, a), (b_bytes, b))):
            a, b = [], []
        ends_a, ends_b = (np.cumsum([0] + [len(x[i]) for i in ids]).tolist() for x, ids in ((a_bytes, a), (b_bytes, b)))
        places = sorted(set(ends_a) & set(ends_b))
        at_a, at_b = (np.searchsorted(ends, places).tolist() for ends in (ends_a, ends_b))
        links = [(a[i - 1], b[j - 1]) for i, j in zip(at_a[1:], at_b[1:])]
        listed = lambda ids, i, j: ",".join(map(str, ids[i:j]))
        groups = ";".join(f"{listed(a, *x)}|{listed(b, *y)}" for x, y in zip(zip(at_a, at_a[1:]), zip(at_b, at_b[1:])))
        counts.update(links)
        found.append((doc_id, len(a), len(b), links, groups))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(doc_id, a, b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
             groups, hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, a, b, links, groups in found]


def aligned(docs, paths):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "groups_sha256"]
    return list(map(tuple, token_alignment.align_documents(docs, *paths, with_groups=True).select(*columns).collect()))


def test_equals_a_walk_over_the_tokens(spark, sf001, paths):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(aligned(docs, paths)) == sorted(expected(rows, paths))


def test_odd_rows(spark, paths):
    texts = ["plain text", None, "", " ", "  two  blanks ", "a  b    c", "\n\n x\ty \r\n", "<s> <|endoftext|> </s>", "literal ▁ piece", "日本語 の テキスト 🙂 é é",
             "x" + "ab" * 20_000, "7 " * 50_000, "it's  'tis don't", "\x00 \x1c end", "plain text"]
    rows = [(i if i % 4 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).coalesce(1)
    assert aligned(docs, paths) == expected(rows, paths)
    assert aligned(docs.limit(0), paths) == aligned(spark.createDataFrame([], SCHEMA), paths) == []


def test_row_products():
    rng = np.random.default_rng(3)
    dense = [rng.integers(0, 3, size) * (rng.random(size) < 0.4) for size in ((7, 9), (9, 5), (0, 9))]
    rows = [sparse.Rows(np.concatenate([[0], np.cumsum((m > 0).sum(1))]).astype(int), np.nonzero(m)[1], m[m > 0], m.shape[1]) for m in dense]
    for i in (0, 2):
        out = sparse.product(rows[i], rows[1])
        back = np.zeros((len(dense[i]), 5), int)
        back[out.owner, out.columns] = out.values
        assert (back == dense[i] @ dense[1]).all()
    turned = rows[0].transposed()
    assert turned.owner.tolist() == np.nonzero(dense[0].T)[0].tolist() and turned.columns.tolist() == np.nonzero(dense[0].T)[1].tolist()
