"""URL rules, the filter audit and ranked search against plain-Python versions."""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from meetflow.llm import filter_audit, lexical_search, url_rules

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("Example.org", "/en/12", "allow"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.b.com", "", "block"), ("com", "/fr/", "block"), (None, "/", "block"),
]


def verdict(host, path):
    best = None
    for rule_host, rule_path, judged in RULES:
        rule_host = (rule_host or "?").lower()
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            best = max(best or ((),), ((rule_host.count("."), len(rule_path), judged, rule_host + rule_path),))
    return (best[0][3], best[0][2]) if best else (None, "allow")


def test_url_rules_match_brute_force(spark, monkeypatch):
    hosts = ["example.org", "WWW.Example.org", "org", "notexample.org", "x.a.b.com", "b.com", "com", "com.", "", "a.net", "é.com"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/123", "/en/2", "/fr/x?a=/de/", "/de/#/fr/", "/de", "/Fr/", "/fr/" + "x" * 50_000]
    urls = [None, "", "no scheme.org/", "://"] + [f"http://{h}{p}" for h in hosts for p in paths] + ["https://example.org/en/1"] * 300
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as path", "2 as domain", "3 as stack")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    monkeypatch.setattr(url_rules, "SHARES", 7)  # the repeated host is swept in pieces
    found = url_rules.judge(rows, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r["row"]["page_id"]] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        assert (r["host"], r["path"]) == (re.sub("[A-Z]", lambda m: m[0].lower(), host), path)
        assert (r["rule"], r["verdict"]) == verdict(r["host"], path)
    assert url_rules.judge(rows.limit(0), rules).count() == 0
    assert {tuple(r) for r in url_rules.judge(rows, rules.limit(0), "block").select("rule", "verdict").collect()} == {(None, "block")}


def filter_documents():
    rng = np.random.default_rng(3)
    kinds = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(500)]
    texts = [None, "", " \t\x0b", "A", "$", "x " * 200, "\x1c\x85  "]
    for _ in range(60):
        n = int(rng.integers(1, 250))
        texts.append(" ".join(rng.choice(kinds[: int(rng.integers(5, 500))], n)) + rng.choice(["", " #", " ABC" * 20]))
    texts += [texts[i] for i in (0, 5, 8, 8, 9, 12)]
    langs = ["en", "de", None, ""]
    return [(i, t, langs[i % 4], "s", 1) for i, t in zip(rng.permutation(len(texts)).tolist(), texts)]


def test_filter_audit_matches_brute_force(spark, monkeypatch):
    rows = filter_documents()
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, len(rows), 2)] + [(None, 1, True), (10_000, 1, True)]
    first, fails = {}, {}
    for i, text, *_ in sorted(rows):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails[i] = {
            name
            for name, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first.setdefault(text, i) != i,
            }.items()
            if failed
        }
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("en", "de", ""):
            left = {i for i, _, lang, *_ in rows if (lang or "") == part}
            own = set(left)
            for step, name in enumerate(order, 1):
                failing, alone = {i for i in own if name in fails[i]}, {i for i in own if fails[i] == {name}}
                gone = failing & left
                left -= gone
                shapley[part, name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), len(failing - gone), len(alone), len(gone & good), len(gone & toxic)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string, part int").repartition(3)
    known = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 900)
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.audit(documents, known).collect()}
    assert found == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert filter_audit.audit(documents.limit(0), known).count() == 0


def test_matrix_counts_every_word(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 900)
    rows = filter_documents()
    documents = spark.createDataFrame([((i,), t) for i, t, *_ in rows], "row struct<id:long>, text string").repartition(3)
    counts, ids = Counter(), set()
    for shard in filter_audit.term_matrix(documents).collect():
        ids.update(shard["terms"])
        for term, n in zip(shard["terms"], shard["counts"]):
            counts[term] += n
    words = Counter(w for _, t, *_ in rows for w in (t or "").encode().split())
    assert sorted(counts.values()) == sorted(words.values())
    assert len(ids) == len(words)


def test_matrix_shards_are_stored_apart(spark, monkeypatch):
    # a task reads a row group at once, whatever the number of shards in its file
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 900)
    documents = spark.createDataFrame([((i,), t) for i, t, *_ in filter_documents()], "row struct<id:long>, text string").coalesce(1)
    matrix = filter_audit.term_matrix(documents)
    groups = []
    for path in matrix.inputFiles():
        stored = pq.ParquetFile(path.removeprefix("file://")).metadata
        groups += [stored.row_group(i).num_rows for i in range(stored.num_row_groups)]
    assert len(groups) > 1
    assert set(groups) == {1}


@pytest.mark.parametrize("postings", [300, 1 << 21])
def test_search_matches_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "SAMPLE", 3)
    rng = np.random.default_rng(5)
    kinds = np.array([f"w{i}" for i in range(150)] + ["É", "Ü9", "İ"])
    odds = 1 / np.arange(1, len(kinds) + 1)
    texts = [None, "", "...", "W0 w0-W1"] + [", ".join(rng.choice(kinds, int(rng.integers(1, 80)), p=odds / odds.sum())) for _ in range(400)]
    texts += texts[10:14] * 3
    items = [(1, " ".join(rng.choice(kinds, 12))), (2, "w149 É"), (3, None), (4, "unknown"), (5, "W0"), (2, "w3"), (None, "w7 w8")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [Counter(terms(t)) for t in texts]
    n, length = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    expected = set()
    for item in {i for i, _ in items}:
        asked, scored = {w for i, t in items if i == item for w in terms(t)}, []
        for doc_id, own in enumerate(counts):
            m, score = 50 + 50 * sum(own.values()) * n // length, 0
            for w in asked & set(own):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for c in counts) + 1)))
                score += weight * (10**9 * own[w] // (1000 * own[w] + 20 * m))
            scored += [(-score, doc_id)] * (score > 0)
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:20], 1)}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in lexical_search.search(documents, benchmark, 20).collect()} == expected
    assert lexical_search.search(documents.limit(0), benchmark).count() == 0
    assert lexical_search.search(documents, benchmark.limit(0)).count() == 0
