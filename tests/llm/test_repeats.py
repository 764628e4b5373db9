"""Removing repeated passages, against a brute-force version."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from viewtrail.llm import repeats


def kept(texts: list[bytes], length: int) -> list[bytes]:
    starts = defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            starts[text[at : at + length]].append((i, at))
    covered = [bytearray(len(t)) for t in texts]
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            covered[i][at : at + length] = b"\1" * length
    return [bytes(b for b, c in zip(t, cover) if not c) for t, cover in zip(texts, covered)]


def sample() -> list[str | None]:
    """Invented texts that share passages of many lengths, some within one text, some periodic."""
    pick = np.random.default_rng(5)
    letters = lambda n: "".join(pick.choice(list("abcdé "), n))
    passages = [letters(n) for n in (39, 40, 41, 70, 200)]
    texts = [letters(30) + passages[i % 5] + letters(int(pick.integers(0, 60))) + passages[i * 3 % 5][: 45 + i % 9] for i in range(60)]
    return [*texts, None, "", "short", "a" * 39, "a" * 100, "ab" * 60, letters(3000), texts[3], texts[3], passages[4] * 3, letters(40)]


def test_removes_what_brute_force_removes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 1024)  # so that long texts are hashed in parts
    texts = sample()
    rows = [(None if i == 8 else i // 2 if i < 6 else i, t, 1, b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, run int, bytes binary").repartition(7)
    want = [(row[0], len((t or "").encode()), left) for row, t, left in zip(rows, texts, kept([(t or "").encode() for t in texts], 40))]
    for gram, batches in ((20, 4), (33, 3)):
        found = repeats.remove_repeats(docs, length=40, gram=gram, batches=batches).collect()
        assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.n_bytes, bytes(r.kept))) for r in found)
        for row in found:
            assert sum(s.end - s.start for s in row.removed) == row.n_bytes - len(row.kept)
            assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_arrays_merge_geometrically(spark):
    arrays = repeats.SuffixArrays(spark)
    batch = lambda *values: spark.createDataFrame([(1, v) for v in values], "gram bigint, suffix bigint")
    repeated = lambda: sorted(r.suffix for r in arrays.repeated().collect())
    steps = [((1, 2, 2), [1], [2]), ((3,), [2], [2]), ((1, 3, 4), [2, 1], [1, 2, 3]), ((4,), [4], [1, 2, 3, 4]), ((5, 4), [4, 1], [1, 2, 3, 4])]
    for values, sizes, found in steps:
        arrays.add(batch(*values))
        assert [size for size, _ in arrays.levels] == sizes and repeated() == found
