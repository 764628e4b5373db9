"""Ranked search against a brute-force ranking."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from viewtrail.llm import ranking

SEPARATED = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, queries, top):
    terms = lambda text: [t.translate(LOWER) for t in SEPARATED.findall(text or "")]
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, counts, sum(counts.values())) for i, counts in held if counts]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(term for _, counts, _ in held for term in counts)
    asked: dict = {}
    for i, text in queries:
        asked.setdefault(i, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for doc, counts, n in held:
            m = 100 - 50 + 50 * n * n_docs // n_terms
            parts = [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in wanted & counts.keys()
            ]
            if sum(parts) > 0:
                scores.append((-sum(parts), doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.fixture()
def tables(spark):
    words = ["sun", "Moon", "été", "ÉTÉ", "tide7", "x_y", "a-b", "日本", "reef", "salt"]
    docs = [(i, " ".join(words[(i * k) % 10] for k in range(1, 3 + i % 13))) for i in range(200)]
    docs += [(500, "sun " * 30_000), (501, None), (502, " \t-!"), (None, "reef reef"), (7, "reef salt"), (7, "reef salt"), (-4, "reef salt")]
    queries = [(1, "MOON, sun"), (2, "reef"), (2, "salt reef"), (3, None), (4, "unheard of"), (None, "été 日本"), (5, "x y a b tide7 sun")]
    return docs, queries


def test_ranking_equals_brute_force(spark, tables, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 16)
    monkeypatch.setattr(ranking, "BUNDLE", 2)
    docs, queries = tables
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id bigint, text string, block bigint, term string").repartition(5)
    items = spark.createDataFrame([(i, t, "y") for i, t in queries], "item_id bigint, text string, bundle string")
    for top in (3, 50):
        got = [tuple(r) for r in ranking.search(rows, items, top=top).collect()]
        assert sorted(got, key=repr) == sorted(ranked(docs, queries, top), key=repr)
    assert ranking.search(rows.limit(0), items).count() == 0
    assert ranking.search(rows, items.limit(0)).count() == 0
