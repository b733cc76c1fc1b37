"""Text operators against brute-force versions, on stored documents and on small odd rows made up here."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, language, language_model, packing, personal_data, quality, repetition, similar_documents, text, toxicity
from cohortlab.llm.ngram_trie import EliasFano, NgramTrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, tiny, very long and repeated texts, with an extra column; all made up."""
    long = " ".join(f"word{i % 997}x{i}" for i in range(60_000))
    rows = [None, "", " \n\t ", "one", "one", "a b c", "ab " * 400, long, long + " more", "Zeile eins\nZeile eins\n\nzwei", "x" * 200_000, "漢字の文章です。" * 20]
    return spark.createDataFrame([(i, t, None, None, None, "kept") for i, t in enumerate(rows)], SCHEMA)


def groups(sets):
    """Smallest linked document of each, by comparing all pairs that share an element."""
    parent, seen = {i: i for i in sets}, collections.defaultdict(list)

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j, common in collections.Counter(j for s in sets[i] for j in seen[s]).items():
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
        for s in sets[i]:
            seen[s].append(i)
    return {i: find(i) for i in sets}


def shingles(text):
    words = WORD.findall(lower(text))
    k = min(5, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()


def check_similar(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    want = groups(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_similar_documents(spark, sf001, texts):
    check_similar(spark.read.parquet(f"{sf001}/documents.parquet"), texts)


def test_similar_documents_in_a_dense_cluster(spark):
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(60):  # copies with an own word or two, some too far from each other
        words = list(base)
        for k in range(1 + i % 3):
            words[(i * 7 + k * 40) % 120] = f"own{i}"
        texts[i] = " ".join(words)
    check_similar(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), texts)


def test_repetition(spark, sf001, texts):
    for r in repetition.document_repetition(spark, sf001).collect():
        text = texts[r.doc_id] or ""
        words, covered = WORD.findall(text), set()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.kept <= (not r.base_failed)


def test_repetition_drops_a_fifth_in_repeats(spark):
    words = [f"w{i:03d}" for i in range(90)]
    docs = spark.createDataFrame([(1, " ".join(words + words[:10])), (2, " ".join(words))], "doc_id bigint, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_rules(docs).collect()} == {1: (False, False), 2: (False, True)}


def test_contamination(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "short item here"), (3, None), (10, item)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "Start, " + item.upper().replace(" ", "-") + "! End", 5), (2, "a SHORT item: here.", 5), (3, None, None), (4, "clean text", 10)], "doc_id bigint, text string, n_chars int")
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {1: (13, 11, ["1", "10"]), 2: (4, 3, ["2"]), 3: (0, 0, []), 4: (2, 0, [])}
    cut = {r.doc_id: (r.text, r.n_chars) for r in decontamination.remove_contamination(docs, benchmark, most_hit=1.0).collect()}
    assert cut == {1: ("Start, ! End", 12), 2: ("a .", 3), 3: (None, None), 4: ("clean text", 10)}
    assert {r.doc_id for r in decontamination.remove_contamination(docs, benchmark).collect()} == {3, 4}
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_by_a_benchmark_in_parts(spark, monkeypatch):
    # Made-up items that overlap by half, so that each text has passages of several parts.
    words = [f"word{i}" for i in range(40)]
    items = [(i, " ".join(words[5 * i:5 * i + 10])) for i in range(7)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    other = " ".join(f"own{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"{other} {' '.join(words)} end"), (2, f"{other} {' '.join(words[:20])} end")], "doc_id bigint, text string")
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", sum(len(t) for _, t in items) // 3)
    cut = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, benchmark, most_hit=1.0).collect()}
    assert cut == {1: f"{other}  end", 2: f"{other}  end"}
    assert {r.doc_id for r in decontamination.remove_contamination(docs, benchmark).collect()} == {2}


def test_packing_round_trip(spark, sf001, texts):
    tokenizer = packing._tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(spark.read.parquet(f"{sf001}/documents.parquet")).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [t for r in own for t in r.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own])
        assert [r.offset for r in own] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += (2048 - int(ends[-1])) * (int(ends[-1]).bit_count() != 1)
    assert padding < 0.02 * 2048 * len(sequences)


def test_language_model(spark, sf001, texts, monkeypatch):
    tokens = {i: WORD.findall(lower(t)) + ["\0"] for i, t in texts.items()}
    learned = [t for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    counts = collections.Counter(w for t in learned for w in t)
    pairs = collections.Counter(p for t in learned for p in zip(["\0", *t], t))
    n, prior = sum(counts.values()), NgramTrie.PRIOR
    total = n + 0.1 * (len(counts) + 1)
    monkeypatch.setattr(language_model, "PART_TOKENS", 60_000)  # several parts, with common words split over them
    for r in language_model.document_scores(spark, sf001).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / total) for w in own), rel_tol=1e-9)
        want = sum(math.log10((pairs[h, w] + prior * (counts[w] + 0.1) / total) / (counts[h] + prior)) for h, w in zip(["\0", *own], own))
        assert abs(r.score - want) < 1e-3 * len(own)


def test_elias_fano_finds_what_it_holds():
    random = np.random.RandomState(1)
    nodes, low = random.randint(0, 50, 2000).astype(np.uint64), random.randint(0, 300, 2000).astype(np.uint64)
    values = np.unique(nodes << np.uint64(32) | low)
    tree = EliasFano.build(values, 50)
    ask = np.array([(i, k) for i in range(50) for k in range(300)])
    place = {int(v): i for i, v in enumerate(values)}
    assert tree.find(ask[:, 0], ask[:, 1].astype(np.uint32)).tolist() == [place.get(i << 32 | k, -1) for i, k in ask.tolist()]


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND text IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    for job, column, least in ((toxicity.document_toxicity, "toxic", 0.8), (quality.document_quality, "quality", 0.9)):
        rows = job(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
        one, zero = (rows[rows[column] == k]["score"].to_numpy() for k in (1, 0))
        assert np.mean((one[:, None] > zero) + 0.5 * (one[:, None] == zero)) >= least


def test_personal_data_patterns():
    # Addresses and numbers made up for the test.
    text = "é mail a.b@x.example.org, 10.0.0.1 or 999.1.1.1; card 4111-1111 1111 1111, call +1 (555) 010-9999."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_personal_data_in_forms_that_the_patterns_miss(spark, sf001):
    weights = personal_data.train_field(spark.read.parquet(f"{sf001}/documents.parquet"))
    # Numbers and addresses made up for the test.
    hidden = [f"{text} {form}{i:03d}{end}" for i in range(20) for text, form, end in (
        ("please call", "(743) 555-3", " today"), ("my number is", "212-555-7", " or so"), ("fax", "640.555.8", " for details"))]
    clean = [f"In {1900 + i} they sold {i * 37} of {i * 911} boxes, see page {i}." for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, weights).collect()}
    assert sum(bool(found[i]) for i in range(len(hidden))) >= 0.8 * len(hidden)
    assert sum(bool(found[len(hidden) + i]) for i in range(len(clean))) <= 0.05 * len(clean)


@pytest.mark.parametrize("job, column", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_held_out_labels_and_partitions_change_no_score(spark, sf001, job, column):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = text.held_out("doc_id", 5)
    scores = [{r["doc_id"]: r["score"] for r in job(d, d.where(~held), marks).collect()} for d, marks in (
        (docs, labels), (docs.repartition(7), labels.withColumn(column, F.when(held, 1).otherwise(F.col(column)))))]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


#: Null, repeated and clashing values, and a text of many numbers.
def odd_jobs():
    labels = lambda spark: spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)], "doc_id bigint, quality int, toxic int")
    benchmark = lambda spark: spark.createDataFrame([(1, "nothing of this is in any text")], "item_id bigint, text string")
    return {
        "repetition": lambda docs, odd: repetition.repetition_rules(docs),
        "similar documents": lambda docs, odd: similar_documents.similar_documents(docs),
        "contamination": lambda docs, odd: decontamination.find_contamination(docs, benchmark(docs.sparkSession)),
        "languages": lambda docs, odd: language.identify_languages(docs, language.train_filters(odd)),
        "language model": lambda docs, odd: language_model.score_documents(docs, docs["doc_id"] > 3),
        "personal data": lambda docs, odd: personal_data.find_personal_data(docs, personal_data.train_field(odd)),
        "toxicity": lambda docs, odd: toxicity.score_toxicity(docs, docs, labels(docs.sparkSession)),
        "quality": lambda docs, odd: quality.score_quality(docs, docs, labels(docs.sparkSession)),
    }


@pytest.mark.parametrize("name", list(odd_jobs()))
def test_odd_rows(spark, odd, name):
    more = [(None, "no id at all", "en", "s", 12, "x"), (4, "again", None, None, None, None), (4, "again", None, None, None, None), (50, "77 " * 50_000, "en", "s", 1, "x")]
    rows = odd.union(spark.createDataFrame(more, odd.schema)).withColumn("_id", F.lit(1)).withColumn("label", F.lit("x"))
    job = odd_jobs()[name]
    for docs in (rows, rows.limit(0), spark.createDataFrame([], rows.schema)):
        found = job(docs, odd).select("doc_id").collect()
        assert collections.Counter(r["doc_id"] for r in found) == collections.Counter(r["doc_id"] for r in docs.select("doc_id").collect())
