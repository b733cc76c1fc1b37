"""Finds personal data: exact patterns, and a semi-Markov random field for spans that the patterns miss."""

from __future__ import annotations

import bisect
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import text as tx

KINDS = ("email", "ip", "card", "phone")
#: Stretches of words that the field is learned from, at most.
SAMPLE = 1500
#: Words of one entity, at most, and words around a digit or @ that are looked at.
LONGEST, AROUND = 5, 2
#: Words that are cut into entities at a time.
WORDS = 200
#: Chance from which a span that no pattern finds is reported.
SURE = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A number long enough to be personal, however it is written.
_NUMBER = re.compile(r"[0-9](?:[ ()./+-]{0,3}[0-9]){6,}")
_GROUPED = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}[.,;:!?)]*")
_WORD, _EVIDENCE = re.compile(r"[^ \t\n\v\f\r]+"), re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of everything that the patterns find, sorted."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            done = domain.end()
            out.append((begin, 0, done))
        at = text.find("@", max(at + 1, done))
    digits = lambda m: "".join(filter("0123456789".__contains__, m[0]))
    out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(out)


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """Words near a digit or @, as lists of neighbouring words."""
    words = [m.span() for m in _WORD.finditer(text)]
    near = np.zeros(len(words) + 1, int)
    for i, (a, b) in enumerate(words):
        if _EVIDENCE.search(text, a, b):
            near[max(i - AROUND, 0)] += 1
            near[min(i + AROUND + 1, len(words))] -= 1
    out: list[list[tuple[int, int]]] = []
    covered = np.cumsum(near) > 0
    for i in np.flatnonzero(covered[:-1]):
        if i and covered[i - 1] and len(out[-1]) < WORDS:
            out[-1].append(words[i])
        else:  # a long stretch goes on in another, which repeats its last words
            out.append([words[i]] if not i or not covered[i - 1] else out[-1][-LONGEST:] + [words[i]])
    return out


def _features(span: str, words: int) -> list[float]:
    """What a whole span looks like, whatever its kind."""
    digits, letters = sum(c in "0123456789" for c in span), sum(map(str.isalpha, span))
    parts = span.rstrip(".,").split(".")
    return [1, words == 1, words > 2, digits == 0, 0 < digits < 7, 7 <= digits < 10, 10 <= digits <= 15, 14 <= digits <= 19, digits > 19, letters == 0, letters > digits,
            "@" in span, "@" in span and "." in span.split("@")[-1], span[0] == "+", len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts),
            14 <= digits <= 19 and letters == 0 and _luhn("".join(c for c in span if c in "0123456789")), span[-1:].isdigit(), "=" in span or '"' in span,
            _GROUPED.fullmatch(span) is not None, " at " in span or "(at)" in span or "[at]" in span]


def _variants(span: str, kind: int) -> list[str]:
    """Other ways to write what a pattern has found, which the patterns miss."""
    digits = "".join(filter("0123456789".__contains__, span))
    if KINDS[kind] == "phone":
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"]
    if KINDS[kind] == "email":
        return [span.replace("@", at) for at in (" at ", "(at)", " [at] ")]
    return [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))] if KINDS[kind] == "card" else []


def _lessons(text: str) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """A stretch with its spans, and its copies with one of them written otherwise.

    Nobody knows what a long number is that no pattern finds, so a stretch with one teaches nothing.
    """
    spans = pattern_spans(text)
    if any(not any(a < m.end() and m.start() < b for a, _, b in spans) for m in _NUMBER.finditer(text)):
        return []
    out = [(text, spans)]
    if len(spans) == 1:
        (a, kind, b), = spans
        out += [(text[:a] + v + text[b:], [(a, kind, a + len(v))]) for v in _variants(text[a:b], kind)]
    return out


def _segments(text: str, words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All candidate spans of a stretch: first word, word after the last, and features."""
    pairs = [(i, j) for j in range(1, len(words) + 1) for i in range(max(j - LONGEST, 0), j)]
    table = np.array([_features(text[words[i][0]:words[j - 1][1]], j - i) for i, j in pairs], float)
    begin, end = np.array(pairs).T
    return begin, end, table


def _chances(begin: np.ndarray, end: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Chance of every span and kind (0: none, one word only), summed over all ways to cut the stretch."""
    n = end.max()
    scores = np.where((end - begin > 1)[:, None] & (np.arange(scores.shape[1]) == 0), -np.inf, scores)
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0
    for i, j, s in zip(begin, end, total):
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
    for i, j, s in zip(begin[::-1], end[::-1], total[::-1]):
        back[i] = np.logaddexp(back[i], s + back[j])
    return np.exp(ahead[begin][:, None] + scores + back[end][:, None] - ahead[n])


def _best(begin: np.ndarray, end: np.ndarray, scores: np.ndarray) -> list[tuple[int, int]]:
    """The best cut of a stretch: indices of its spans and their kinds, without the words of no kind."""
    n = end.max()
    best, back = np.full(n + 1, -np.inf), [None] * (n + 1)
    best[0] = 0
    for s, (i, j) in enumerate(zip(begin, end)):
        kind = int(scores[s].argmax()) if j - i == 1 else 1 + int(scores[s, 1:].argmax())
        if best[i] + scores[s, kind] > best[j]:
            best[j], back[j] = best[i] + scores[s, kind], (s, kind)
    out = []
    while n:
        s, kind = back[n]
        out += [(s, kind)] * (kind > 0)
        n = begin[s]
    return out


def train_field(docs: DataFrame, passes: int = 4, rate: float = 0.3) -> np.ndarray:
    """Weights of each kind's span features, learned from a bounded sample of stretches, half of them with spans that the patterns find.

    The field also learns from copies of these that write the found spans in ways that the patterns miss.
    """

    def stretches(part: pa.RecordBatch) -> dict:
        found = [text[w[0][0]:w[-1][1]] for text in part.column("text").to_pylist() if text and _EVIDENCE.search(text) for w in _stretches(text)]
        return {"stretch": pa.array(found, pa.string()), "known": pa.array([bool(pattern_spans(x)) for x in found], pa.bool_())}

    rows = tx.map_texts(docs, {"text": "string"}, stretches, "stretch string, known boolean").distinct()
    sample = [r.stretch for known in (True, False) for r in rows.where(F.col("known") == known).orderBy(F.xxhash64("stretch"), "stretch").limit(SAMPLE // 2).collect()]
    weights = np.zeros((len(KINDS) + 1, len(_features("x", 1))))
    weights[0, 0], squares = 1.0, np.full_like(weights, 1e-6)
    prepared = []
    for text, spans in (lesson for stretch in sample for lesson in _lessons(stretch)):
        words = [m.span() for m in _WORD.finditer(text)]
        begin, end, table = _segments(text, words)
        truth, starts, ends = np.zeros((len(begin), len(KINDS) + 1)), np.array([w[0] for w in words]), np.array([w[1] for w in words])
        free = np.ones(len(words), bool)
        for a, kind, b in spans:
            i, j = int(np.searchsorted(ends, a, side="right")), int(np.searchsorted(starts, b))
            at = np.flatnonzero((begin == i) & (end == j))
            if len(at) and free[i:j].all():
                truth[at[0], kind + 1], free[i:j] = 1, False
        truth[(end - begin == 1) & free[begin], 0] = 1
        prepared.append((begin, end, table, truth))
    for _ in range(passes):
        for begin, end, table, truth in prepared:
            slope = (truth - _chances(begin, end, table @ weights.T)).T @ table - 1e-4 * weights
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
    return weights


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Personal data in every text: ``doc_id`` and lists ``patterns`` and ``spans`` of ``kind:start:end`` in characters.

    ``patterns`` has what the patterns find; ``spans`` adds those of the best cut of each stretch of
    words that overlap none of them and are nearly certain. A null or empty text has none; repeated rows each get a row.
    """

    def run(part: pa.RecordBatch) -> dict:
        patterns, spans = [], []
        for text in part.column("text").to_pylist():
            found = pattern_spans(text) if text and _EVIDENCE.search(text) else []
            more, starts = set(), [a for a, _, _ in found]
            ends = np.maximum.accumulate([b for _, _, b in found]).tolist()  # the last end of this and all earlier spans
            for words in _stretches(text) if text and _EVIDENCE.search(text) else []:
                begin, end, table = _segments(text, words)
                scores, chances = table @ weights.T, None
                for s, kind in _best(begin, end, scores):
                    a, b = words[begin[s]][0], words[end[s] - 1][1]
                    before = bisect.bisect_left(starts, b)
                    if not before or ends[before - 1] <= a:
                        chances = _chances(begin, end, scores) if chances is None else chances
                        if chances[s, kind] >= SURE:
                            more.add((a, kind - 1, b))
            patterns.append([f"{KINDS[k]}:{a}:{b}" for a, k, b in found])
            spans.append([f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted([*found, *more])])
        kind = pa.list_(pa.string())
        return {"doc_id": part.column("doc_id"), "patterns": pa.array(patterns, kind), "spans": pa.array(spans, kind)}

    return tx.map_texts(docs, {"doc_id": "bigint", "text": "string"}, run, "doc_id bigint, patterns array<string>, spans array<string>")


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the patterns find, and all spans."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    found = find_personal_data(docs, train_field(docs))
    count = lambda kind: F.size(F.filter("patterns", lambda x: F.startswith(x, F.lit(kind + ":")))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("patterns", ",").cast("binary"), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
