"""Finding benchmark items inside documents.

A document leaks an item when some stretch of it, as many words long as the
item, is at least 0.8 similar to the item: weighted Jaccard similarity of
their five-word shingles, each weighing as often as it occurs. A document that is
shorter than the item is compared as a whole, with every item that it shares
enough shingles with.

Stretches are compared by SimHash. Fingerprints of 64 bits are cut into four
blocks; two fingerprints at most 19 bits apart differ by at most 4 bits in
one of the blocks, so looking up every value within 4 bits of each block
finds all fingerprints in that radius. What is found is then verified
exactly. Only stretches that can pass are fingerprinted: two multisets of S
shingles that are t similar share at least 2t/(1+t) S of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import row_key, text_chunks
from viewtrail.llm.words import shingles, word_hashes

WORDS = 5
THRESHOLD = 0.8
#: Items 0.8 similar differ by 10 bits on average, and by more than this once in over 1000 cases.
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
#: Characters of benchmark text held in memory at a time; a larger benchmark takes more passes.
ITEM_CHARS = 4_000_000

FOUND = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"


def simhash(windows: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprint of each row of shingle hashes; repeated shingles weigh repeatedly."""
    bits = np.unpackbits(np.ascontiguousarray(windows).view(np.uint8).reshape(*windows.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > windows.shape[1], axis=1).view(np.uint64).reshape(-1)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a given one."""

    def __init__(self, fingerprints: np.ndarray, radius: int = RADIUS):
        self.fingerprints, self.radius = fingerprints, radius
        near = range(radius // BLOCKS + 1)
        self.masks = np.array([sum(1 << b for b in c) for k in near for c in combinations(range(BLOCK_BITS), k)], np.int64)
        parts = fingerprints.view(np.uint16).reshape(-1, BLOCKS)
        self.order = [np.argsort(parts[:, k], kind="stable") for k in range(BLOCKS)]
        self.first = [np.searchsorted(parts[o, k], np.arange(2**BLOCK_BITS + 1)) for k, o in enumerate(self.order)]

    def search(self, fingerprint: np.uint64) -> np.ndarray:
        found = []
        for k, part in enumerate(np.array([fingerprint]).view(np.uint16).astype(np.int64)):
            values = part ^ self.masks
            starts, ends = self.first[k][values], self.first[k][values + 1]
            found += [self.order[k][a:b] for a, b in zip(starts[ends > starts], ends[ends > starts])]
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return found[np.bitwise_count(self.fingerprints[found] ^ fingerprint) <= self.radius]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(inverse[: len(a)], minlength=len(values)), np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class Items:
    """Benchmark items, ready to be looked for."""

    def __init__(self, item_ids: list, texts: list[str], threshold: float):
        words, word_bounds = word_hashes(texts)
        values, bounds = shingles(words, word_bounds, WORDS)
        kept = [i for i in range(len(texts)) if bounds[i + 1] > bounds[i]]
        self.item_ids, self.threshold = [item_ids[i] for i in kept], threshold
        self.words = np.diff(word_bounds)[kept]
        self.shingles = [values[bounds[i] : bounds[i + 1]] for i in kept]
        self.sizes = np.array([len(s) for s in self.shingles])
        self.known = np.unique(values)
        self.maybe = np.zeros(2**22, bool)  # by the top bits; spares most look-ups
        self.maybe[self.known >> np.uint64(42)] = True
        self.of_size = {}  # shingles, whose they are, and fingerprints of the items of each size
        for size in np.unique(self.sizes):
            items = np.flatnonzero(self.sizes == size)
            own = np.stack([self.shingles[i] for i in items])
            order = np.argsort(own, axis=None)
            self.of_size[int(size)] = items, own.reshape(-1)[order], items[order // size], HammingIndex(simhash(own))

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, similarity, first word, words) of the best stretch for each pair that passes."""
        words, word_bounds = word_hashes(texts)
        values, bounds = shingles(words, word_bounds, WORDS)
        lengths = np.diff(bounds)
        hits = np.flatnonzero(self.maybe[values >> np.uint64(42)])
        hits = hits[np.isin(values[hits], self.known)]
        if not len(hits):
            return
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size, (items, known, owners, index) in self.of_size.items():
            own = hits[np.isin(values[hits], known)]
            shared = np.searchsorted(own, bounds[1:]) - np.searchsorted(own, bounds[:-1])
            enough = self.threshold / (1 + self.threshold) * (lengths + size) - 1e-9
            for t in np.flatnonzero((lengths < size) & (lengths >= self.threshold * size - 1e-9) & (shared >= enough)):
                whole = values[bounds[t] : bounds[t + 1]]
                asked = np.unique(whole)
                ranges = zip(np.searchsorted(known, asked), np.searchsorted(known, asked, "right"))
                near, common = np.unique(np.concatenate([owners[a:b] for a, b in ranges]), return_counts=True)
                for item in near[common >= enough[t]]:
                    alike = similarity(whole, self.shingles[item])
                    if alike >= self.threshold - 1e-9:
                        best[int(t), int(item)] = alike, 0
            least = math.ceil(2 * self.threshold / (1 + self.threshold) * size - 1e-9)
            if len(own) < least:
                continue
            # A stretch that can pass starts at most size - least places before its first hit.
            starts = np.unique(own[:, None] - np.arange(size - least + 1))
            starts = starts[(starts >= 0) & (starts + size <= len(values))]
            starts = starts[np.searchsorted(own, starts + size) - np.searchsorted(own, starts) >= least]
            text = np.searchsorted(bounds, starts, "right") - 1
            inside = starts + size <= bounds[text + 1]
            starts, text = starts[inside], text[inside]
            for at in range(0, len(starts), 2048):
                windows = values[starts[at : at + 2048, None] + np.arange(size)]
                prints, which = np.unique(simhash(windows), return_inverse=True)
                near = [items[index.search(p)] for p in prints]
                for k, fingerprint in enumerate(which):
                    for item in near[fingerprint]:
                        alike = similarity(windows[k], self.shingles[item])
                        if alike >= self.threshold - 1e-9:
                            t = int(text[at + k])
                            new = (alike, -int(starts[at + k] - bounds[t]))
                            best[t, int(item)] = max(new, best.get((t, int(item)), new))
        for (t, item), (alike, first) in best.items():
            yield t, item, alike, -first, int(min(self.words[item], word_bounds[t + 1] - word_bounds[t]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text), one row per pair.

    Gives the best similarity and the stretch it was reached on (first word,
    counted from 0, and words). Case, punctuation and white space do not
    count. A text of fewer than five words is a single shingle of them all,
    so so short an item is found only as a whole document. A document shorter
    than an item is one stretch, so an item cut short is found too. Null and wordless
    texts match nothing. Repeated rows are reported as often as they occur;
    other columns are not used. The benchmark is gone through in blocks of
    bounded size, each compared with all documents.
    """
    spark = docs.sparkSession
    blocks, size = [([], [])], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if size > ITEM_CHARS:
            blocks.append(([], []))
            size = 0
        blocks[-1][0].append(row.item_id)
        blocks[-1][1].append(row.text or "")
        size += len(row.text or "")

    def finder(block):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value, threshold)
            for batch in batches:
                for first, texts in text_chunks(batch.column(1)) if len(items.sizes) else ():
                    found = [
                        (batch.column(0)[first + t].as_py(), items.item_ids[i], alike, at, n_words)
                        for t, i, alike, at, n_words in items.find(texts)
                    ]
                    columns = zip(*found) if found else [[]] * 5
                    types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "similarity", "first_word", "n_words"]
                    )

        return scan

    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text")
    found = texts.mapInArrow(finder(blocks[0]), FOUND)
    for block in blocks[1:]:
        found = found.union(texts.mapInArrow(finder(block), FOUND))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found; those without a doc_id are told apart by their text."""
    key = row_key(docs, "text")
    leaking = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, **how).select(F.col("doc_id").alias("key")).distinct()
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).join(leaking, "key", "left_anti").select("row.*")
