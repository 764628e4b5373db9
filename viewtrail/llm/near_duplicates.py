"""Similarity join of documents on their word shingles, with Bayesian pruning.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.8. The work goes in steps that each shuffle
little and never hold a large group in one task:

1. Every text becomes MinHash values. Texts with equal shingle sets are
   copies; one of them stands for all from here on.
2. Texts that share a band of MinHash values are candidates. Buckets are cut
   into square tiles of bounded size. Inside a tile, signatures are compared
   a few values at a time, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below a tolerance.
   Surviving pairs join texts into candidate groups.
3. Candidate groups, again in tiles, are compared pair by pair: first by the
   same pruning, then exactly on the shingles. Links are counted and joined
   into classes where they are found, so pairs never become rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import row_key, saved, text_chunks, whole_groups
from viewtrail.llm.components import components
from viewtrail.llm.words import mixed, shingles, word_hashes

WORDS = 5
THRESHOLD = 0.8
#: 32 bands of 5 values: a pair at the threshold misses every band once in 300,000 times.
BANDS, BAND_VALUES = 32, 5
VALUES = BANDS * BAND_VALUES
#: Signature bytes compared between two looks at the posterior.
STEP = 16
#: Rows of a bucket or group in one block; a tile holds two blocks.
BLOCK = 512


def fewest_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on) for each look.

    With every similarity equally likely beforehand, m matches in n values
    leave the similarity Beta(m + 1, n - m + 1) distributed, which reaches
    ``threshold`` as often as n + 1 throws at that chance give at most m hits.
    """
    looks = []
    for n in range(STEP, VALUES + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
        looks.append((n, m))
    return looks


def _factors() -> np.ndarray:
    return mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, content (equal for equal shingle sets), bands, signature."""
    factors = _factors()[:, None]
    for batch in batches:
        doc_ids = batch.column(0)
        for first, texts in text_chunks(batch.column(1)):
            values, bounds = shingles(*word_hashes(texts), WORDS)
            content, bands, signatures = [], [], []
            for i, text in enumerate(texts):
                own = np.unique(values[bounds[i] : bounds[i + 1]])
                if not len(own):  # without words, equal only to the very same text; empty texts to none
                    name = b"text" + text.encode("utf-8", "surrogatepass") if text else b"id%d" % (doc_ids[first + i].as_py() or 0)
                    content.append(hashlib.blake2b(name, digest_size=16).digest())
                    bands.append([])
                    signatures.append(b"")
                    continue
                least = np.full(VALUES, 2**64 - 1, np.uint64)
                for at in range(0, len(own), 4096):
                    np.minimum(least, (own[at : at + 4096] * factors).min(axis=1), out=least)
                content.append(hashlib.blake2b(own, digest_size=16).digest())
                least = mixed(least)
                grouped = (least.reshape(BANDS, BAND_VALUES) * factors[:BAND_VALUES, 0]).sum(axis=1, dtype=np.uint64)
                bands.append(mixed(grouped + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                signatures.append((least & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [doc_ids.slice(first, len(texts)), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "content", "bands", "signature"],
            )


def _tiled(members: DataFrame, group: str) -> DataFrame:
    """``members`` of groups of ``size`` rows dealt into tiles of two blocks (block, low, high)."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    return (
        members.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other", "size")
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high")
    )


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of each group, and the end."""
    new = np.ones(table.num_rows + 1, bool)
    new[1:-1] = np.any([v[1:] != v[:-1] for v in (table[k].to_numpy() for k in keys)], axis=0)
    return np.flatnonzero(new)


def _may_link(a: np.ndarray, b: np.ndarray, looks: list[tuple[int, int]]) -> np.ndarray:
    """Indices of the signature pairs (rows of ``a`` and ``b``) that pass every look."""
    alive = np.arange(max(len(a), len(b)))
    matches = np.zeros(len(alive), np.int32)
    for n, least in looks:
        x = a[alive, n - STEP : n] if len(a) > 1 else a[:, n - STEP : n]
        matches = matches + (x == b[alive, n - STEP : n]).sum(axis=1, dtype=np.int32)
        alive, matches = alive[matches >= least], matches[matches >= least]
        if not len(alive):
            break
    return alive


def _candidate_links(looks: list[tuple[int, int]]):
    """For each bucket tile, links that join all its texts whose pairs survive pruning."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["bucket", "low", "high"]
        for table in whole_groups(batches, keys):
            ids, signatures = table["id"].to_numpy(), _signatures(table["signature"])
            starts = _group_starts(table, keys)
            sizes = np.diff(starts)
            a, b = [], []
            for size in range(2, 9):  # small buckets together
                at = starts[:-1][sizes == size]
                for i in range(size if len(at) else 0):
                    for j in range(i + 1, size):
                        alive = _may_link(signatures[at + i], signatures[at + j], looks)
                        a.append(ids[at[alive] + i])
                        b.append(ids[at[alive] + j])
            for at, size in zip(starts[:-1][sizes > 8], sizes[sizes > 8]):
                left = np.arange(at, at + size)  # not reached yet
                while len(left) > 1:
                    reached, left = [left[0]], left[1:]
                    while reached and len(left):
                        row = reached.pop()
                        near = _may_link(signatures[row : row + 1], signatures[left], looks)
                        a.append(np.full(len(near), ids[row]))
                        b.append(ids[left[near]])
                        reached.extend(left[near])
                        left = np.delete(left, near)
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return scan


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One row of each connected set of rows 0..n-1 under links a-b, for every row."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label


def _exact_links(looks: list[tuple[int, int]], threshold: float):
    """For each tile of a candidate group: every text's links there, and one it is joined to."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["label", "low", "high"]
        for table in whole_groups(batches, keys, 2 * BLOCK):
            ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
            signatures = _signatures(table["signature"])
            across = table["low"].to_numpy() != table["high"].to_numpy()
            starts = _group_starts(table, keys)
            end = np.repeat(starts[1:], np.diff(starts))
            sets: list[np.ndarray] = []
            for _, texts in text_chunks(table["text"].combine_chunks()):
                values, bounds = shingles(*word_hashes(texts), WORDS)
                sets += [np.unique(values[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            links, a, b = np.zeros(len(ids), np.int64), [], []
            for row in range(len(ids)):
                near = np.arange(row + 1, end[row])
                if across[row]:  # pairs within a block are met in its own tile
                    near = near[block[near] != block[row]]
                fewer, more = np.minimum(sizes[near], sizes[row]), np.maximum(sizes[near], sizes[row])
                near = near[fewer >= threshold * more]
                if len(near):
                    near = near[_may_link(signatures[row : row + 1], signatures[near], looks)]
                if not len(near):
                    continue
                values = np.concatenate([sets[k] for k in near])
                at = np.minimum(np.searchsorted(sets[row], values), sizes[row] - 1)
                offsets = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
                common = np.add.reduceat((sets[row][at] == values).astype(np.int64), offsets)
                near = near[common >= threshold * (sizes[near] + sizes[row] - common) - 1e-9]
                links[row] += copies[near].sum()
                links[near] += copies[row]
                a.append(np.full(len(near), row))
                b.append(near)
            if not a:
                continue
            root = ids[_joined(len(ids), np.concatenate(a), np.concatenate(b))]
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(root[found]), pa.array(links[found])], ["a", "b", "links"])

    return scan


def link_documents(docs: DataFrame, *, threshold: float = THRESHOLD, tolerance: float = 1e-5) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, class_id, copy_of, n_links.

    ``n_links`` counts the other documents whose shingles are at least
    ``threshold`` similar; ``class_id`` is the smallest doc_id of all that
    such links join, ``copy_of`` the smallest with the same set of shingles.
    Texts of fewer than five words have one shingle, of all their words.
    Texts without words are similar only to equal ones, null and empty texts
    to none. ``doc_id`` is the key: rows that repeat it are one document,
    and null ids count as one document 0. Other columns are not used.
    """
    spark = docs.sparkSession
    looks = fewest_matches(threshold, tolerance)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_id"), "text")
    sketches = saved(
        spark,
        keyed.mapInArrow(_sketches, "doc_id bigint, content binary, bands array<bigint>, signature binary"),
        "sketches",
    )
    texts = saved(
        spark,
        sketches.groupBy("content")
        .agg(F.min(F.struct("doc_id", "bands", "signature")).alias("one"), F.count_distinct("doc_id").alias("copies"))
        .select("content", F.col("one.doc_id").alias("id"), "copies", "one.bands", "one.signature"),
        "texts",
    )

    members = texts.select(F.explode("bands").alias("bucket"), "id")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    in_tiles = _tiled(members.join(shared, "bucket").join(texts.select("id", "signature"), "id"), "bucket")
    candidates = components(spark, in_tiles.mapInArrow(_candidate_links(looks), "a bigint, b bigint"))

    sizes = candidates.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    grouped = (
        candidates.join(sizes, "label")
        .join(texts.select("id", "copies", "signature"), "id")
        .join(keyed.withColumnRenamed("doc_id", "id"), "id")
    )
    links = saved(
        spark,
        _tiled(grouped, "label").mapInArrow(_exact_links(looks, threshold), "a bigint, b bigint, links bigint"),
        "links",
    )
    classes = components(spark, links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    verdicts = (
        texts.select("content", "id", "copies")
        .join(classes, "id", "left")
        .join(counts, "id", "left")
        .select(
            "content",
            F.coalesce("label", "id").alias("class_id"),
            F.col("id").alias("copy_of"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sketches.select("doc_id", "content").join(verdicts, "content").drop("content")


def one_of_each(docs: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the document with the smallest id.

    Rows that repeat both doc_id and text are one document and stay once. Of
    different texts with one doc_id, one holds the id; the others, like rows without a
    doc_id, are documents of their own, which come after all with an id. Rows with
    neither id nor text all stay.
    """
    own, text = row_key(docs, "text"), F.xxhash64("text")
    rows = docs.select(own.alias("id"), text.alias("hash"))
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("hash").alias("holder")).filter("n > 1")
    repeated = saved(docs.sparkSession, repeated.select("id", "holder"), "repeated-ids")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), own.alias("id"), text.alias("hash")).join(repeated, "id", "left")
    later = F.xxhash64("id", "hash").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    again = F.col("holder").isNotNull() & (F.col("row.doc_id").isNotNull() | F.coalesce(F.col("row.text") != "", F.lit(False)))
    keyed = keyed.select("row", F.when(F.col("hash") != F.col("holder"), later).otherwise(F.col("id")).alias("key"), again.alias("again"))
    verdicts = link_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"), **how)
    dropped = verdicts.filter("doc_id != class_id").select(F.col("doc_id").alias("key")).distinct()
    kept = keyed.join(dropped, "key", "left_anti")
    return kept.filter("NOT again").union(kept.filter("again").dropDuplicates(["key"])).select("row.*")
