"""The source mix: water-filled targets, seeded draws and odd rows."""

from __future__ import annotations

import re

import pytest

from cohortlab.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, size int, weight string"


def targets(sizes, weights, wanted, epochs):
    """Deals ``wanted`` out by weight, clamping one full source at a time."""
    out, open_ = {}, set(sizes)
    while open_:
        level = (wanted - sum(out.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if epochs * sizes[s] <= level * weights[s]}
        if not full:
            return out | {s: level * weights[s] for s in open_}
        out |= {s: epochs * sizes[s] for s in full}
        open_ -= full
    return out


def check(docs, rows, share, epochs):
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, longest, taken = {}, {}, {}
    for r in rows:
        n = size(r["text"])
        sizes[r["source"]] = sizes.get(r["source"], 0) + n
        longest[r["source"]] = max(longest.get(r["source"], 0), n)
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    wanted = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, share * sum(sizes.values()), epochs)
    got = mix_sources(docs, share=share, epochs=epochs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(wanted[r["source"]])
        assert r["taken"] == r["size"] * r["repeats"] <= epochs * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for s, n in taken.items():
        assert abs(n - wanted[s]) <= longest[s] / 2 + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5), share=share, epochs=epochs).collect()))


@pytest.mark.parametrize("share, epochs", [(1.5, 2), (0.4, 1)])
def test_sources_come_near_their_targets(spark, sf001, share, epochs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    check(docs, docs.collect(), share, epochs)


def test_odd_rows(spark):
    rows = [(i if i % 5 else None, None if i % 7 == 0 else "w " * (i % 11), source, 9, "x")
            for i in range(60) for source in (None, "", "é", "Z", "a")]
    docs = spark.createDataFrame(rows + [(1000, "long " * 50_000, "a", 9, "x"), (1001, None, "empty", 9, "x")], SCHEMA)
    check(docs, docs.collect(), 1.5, 2)
    assert mix_sources(docs.limit(0)).count() == mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r["taken"] for r in mix_sources(docs.where("text IS NULL")).collect()} == {0}


def test_repeated_rows_are_drawn_together(spark):
    docs = spark.createDataFrame([(i // 4, f"text {i // 4}", "s", 1, "x") for i in range(400)], SCHEMA)
    repeats = {}
    for r in mix_sources(docs).collect():
        repeats.setdefault(r["doc_id"], set()).add(r["repeats"])
    assert {len(x) for x in repeats.values()} == {1} and {1, 2} == set.union(*repeats.values())
