"""The corpus queries and the pipeline over small tables, whole."""

from __future__ import annotations

import hashlib
import re

import pytest

import corpus_pipeline
from viewtrail.llm import queries
from viewtrail.sources.tables import read_table

#: The patterns of credentials that are always looked for, with the group whose length counts and the least length.
SECRETS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


@pytest.fixture(scope="module")
def docs(spark, odd_tables):
    return {r.doc_id: r for r in read_table(spark, odd_tables, "documents").collect()}


def test_secrets_equal_plain_patterns(spark, odd_tables, docs):
    found = queries.document_secrets(spark, odd_tables).collect()
    assert len(found) == len(docs)
    for row in found:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern, group, least) in enumerate(SECRETS)
            for m in pattern.finditer(docs[row.doc_id].text or "")
            if len(m[group]) >= least
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(text for *_, text in sorted(spans)).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(order == k for _, order, _ in spans) for k in range(3))


def test_held_out_languages_are_right(spark, odd_tables, docs):
    found = queries.document_languages(spark, odd_tables).collect()
    judged = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang and re.search(r"[^\W\d_]", docs[r.doc_id].text or "")]
    assert len(found) == len(docs) and len(judged) > 100 and sum(judged) > 0.95 * len(judged)
    assert all(r.lang_pred == "und" for r in found if not re.search(r"[^\W\d_]", docs[r.doc_id].text or ""))


def test_sources_meet_their_targets(spark, odd_tables, docs):
    found = queries.source_mix(spark, odd_tables).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for i, d in docs.items()}
    assert {r.doc_id: r.size for r in found} == sizes and all(0 <= r.taken <= 3 * r.size for r in found)
    for source in {d.source for d in docs.values()}:
        own = [r for r in found if docs[r.doc_id].source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.1 * own[0].target


def test_the_pipeline_writes_what_it_kept(spark, odd_tables, docs, monkeypatch):
    kept = {}
    stages = [(name, lambda *given, name=name, stage=stage: kept.setdefault(name, stage(*given))) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    written = corpus_pipeline.run(spark, odd_tables)
    *texts, last = kept
    ids = {name: {r.doc_id for r in kept[name].select("doc_id").collect()} for name in texts}
    assert all(kept[name].columns == list(next(iter(docs.values())).asDict()) for name in texts)
    assert ids["language"] <= set(docs) and ids["near duplicates"] < ids["language"] and ids["decontamination"] < ids["near duplicates"]
    assert written.count() == kept["mix"].count() and {r.doc_id for r in written.collect()} == ids["mix"]
