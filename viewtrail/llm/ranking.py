"""Ranked search: the best documents for each of a set of queries.

Documents and queries are both held as inverted indexes in blocks: documents in
blocks of a few thousand, queries in bundles of a few dozen. Terms are dealt to
owners. A bundle visits one owner after the other, once for every block of
documents, and carries the scores so far of each document that shares a term
with a query. An owner adds what its terms contribute, in whole numbers, so the
order of the owners does not matter. After the last one the best documents of
each block are chosen, then the best of those.

A task holds the scores of one bundle in one block, however common a term is and
however many documents there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.common import saved

TOP = 50
OWNERS = 3
BLOCK, BUNDLE = 4096, 64
#: Words after which a block is closed, even if it holds few documents.
BLOCK_WORDS = 4_000_000

#: Every byte that separates terms becomes a space, and A to Z become a to z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX = "block bigint, term binary, places array<int>, counts array<bigint>, ids array<bigint>"
SCORES = "bundle bigint, block bigint, query int, places array<int>, scores array<bigint>"


def terms_of(text: str) -> list[bytes]:
    """All terms of a text: runs of letters, digits and characters beyond ASCII."""
    return text.encode().translate(TERM_BYTES).split()


class Block:
    """Texts being indexed together."""

    def __init__(self):
        self.codes = defaultdict(count().__next__)
        self.codes[b""]  # stands for the text itself: it occurs once for every term
        self.ids, self.texts, self.words = [], [], 0

    def add(self, own_id: int | None, text: str) -> None:
        terms = terms_of(text)
        if terms:
            self.ids.append(own_id)
            self.texts.append(np.fromiter(map(self.codes.__getitem__, terms), np.int64, len(terms)))
            self.words += len(terms)

    def batch(self, block: int) -> pa.RecordBatch:
        """A row for each term: the places of the texts that hold it and how often they do. Texts are in order of id, null last."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i]))
        sizes = np.array([len(self.texts[i]) for i in order])
        places = np.repeat(np.arange(len(order)), sizes)
        pairs, counts = np.unique(np.concatenate([self.texts[i] for i in order]) * len(order) + places, return_counts=True)
        pairs, counts = np.concatenate([np.arange(len(order)), pairs]), np.concatenate([sizes, counts])
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(self.codes) + 1) * len(order)).astype(np.int32))
        ids = [[self.ids[i] for i in order]] + [None] * (len(self.codes) - 1)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(self.codes), block)),
                pa.array(list(self.codes), pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array((pairs % len(order)).astype(np.int32))),
                pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
                pa.array(ids, pa.list_(pa.int64())),
            ],
            ["block", "term", "places", "counts", "ids"],
        )


def inverted(texts: DataFrame, rows: int) -> DataFrame:
    """An index of ``texts`` (id, text) in blocks of at most ``rows`` texts; texts without a term are left out.

    The empty term of each block lists all its texts with their lengths and ids.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        block = Block()
        for batch in batches:
            for own_id, text in zip(*batch.columns):
                block.add(own_id.as_py(), text.as_py() or "")
                if len(block.ids) == rows or block.words > BLOCK_WORDS:
                    yield block.batch(next(numbers))
                    block = Block()
        if block.ids:
            yield block.batch(next(numbers))

    return texts.mapInArrow(scan, INDEX)


def owner_stage(top: int | None):
    """What an owner does with a visiting bundle: add the contributions of its terms.

    Query -1 of the visitor holds the documents' length norms. The last owner
    hands on only the ``top`` best documents of each query.
    """

    def add(visitor: pa.Table, postings: pa.Table) -> pa.Table:
        rows = zip(*(visitor[c] for c in ("query", "places", "scores")))
        carried = {query.as_py(): (places.values.to_numpy(), values.values.to_numpy()) for query, places, values in rows}
        norms = carried.pop(-1)[1]
        scores = defaultdict(lambda: np.zeros(len(norms), np.int64))
        for query, (places, values) in carried.items():
            scores[query][places] = values
        for weight, queries, places, counts in zip(*(postings[c] for c in ("weight", "queries", "places", "counts"))):
            places, times = places.values.to_numpy(), counts.values.to_numpy()
            added = weight.as_py() * (1_000_000_000 * times // (1000 * times + 20 * norms[places]))
            for query in queries.as_py():
                scores[query][places] += added
        rows = [] if top else [(-1, np.arange(len(norms)), norms)]
        for query, values in scores.items():
            places = np.flatnonzero(values)
            if top:
                places = places[np.argsort(-values[places], kind="stable")[:top]]  # ties: smaller ids first
            rows.append((query, places, values[places]))
        key = visitor.select(["bundle", "block"]).slice(0, 1).to_pylist()[0]
        columns = [[key["bundle"]] * len(rows), [key["block"]] * len(rows), *zip(*rows)] if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bundle", "block", "query", "places", "scores"])

    return add


def search(docs: DataFrame, queries: DataFrame, *, top: int = TOP, owners: int = OWNERS) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    With N documents that have a term, L terms in them all, n in this one, tf
    of them the term in question, which df documents hold, a document scores for each
    different term of the query

        floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 20 m)),  m = 50 + 50 n N div L

    Only scores above 0 count. Equal scores are ranked by doc_id, null last. Rows
    of ``docs`` with one doc_id are documents of their own; rows of ``queries``
    with one item_id are one query that has the terms of them all. Null texts have no terms, and
    a query without terms finds nothing. Other columns are not used.
    """
    spark = docs.sparkSession
    merged = queries.groupBy(queries["item_id"].cast("bigint").alias("id")).agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    asked = saved(spark, inverted(merged, BUNDLE).withColumnRenamed("block", "bundle"), "queries")
    index = inverted(docs.select(docs["doc_id"].cast("bigint").alias("id"), "text"), BLOCK)
    index = saved(spark, index.join(asked.select("term").distinct(), "term", "left_semi"), "index")

    itself = F.length("term") == 0
    blocks = index.filter(itself)
    n_docs, n_terms = blocks.agg(F.sum(F.size("places")), F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    if not n_docs:
        n_docs = n_terms = 1  # nothing to rank
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.sum(F.size("places")) + 1)))
    weights = index.filter(~itself).groupBy("term").agg(weight.cast("bigint").alias("weight"))
    terms = asked.filter(~itself).select("bundle", "term", F.col("places").alias("queries")).join(weights, "term")
    terms = saved(spark, terms.withColumn("owner", F.pmod(F.xxhash64("term"), F.lit(owners))), "query-terms")

    norms = F.expr(f"transform(counts, n -> 50 + (cast(n as decimal(28, 0)) * {50 * n_docs}) div {n_terms})")
    visitors = blocks.select("term", "block", "places", norms.alias("scores")).join(asked.filter(itself).select("term", "bundle"), "term")
    visitors = visitors.select("bundle", "block", F.lit(-1).alias("query"), "places", "scores")
    for owner in range(owners):
        postings = index.join(terms.filter(F.col("owner") == owner), "term").select("bundle", "block", "weight", "queries", "places", "counts")
        postings = postings.toDF(*postings.columns)  # not the columns that the visitors were made from
        stage = owner_stage(top if owner == owners - 1 else None)
        visitors = visitors.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(stage, SCORES)

    found = visitors.select("bundle", "block", "query", F.explode(F.arrays_zip("places", "scores")).alias("at"))
    found = found.join(blocks.select("block", F.col("ids").alias("doc_ids")), "block")
    found = found.join(asked.filter(itself).select("bundle", F.col("ids").alias("item_ids")), "bundle")
    found = found.select(
        F.get("item_ids", F.col("query")).alias("item_id"), F.get("doc_ids", F.col("at.places")).alias("doc_id"), F.col("at.scores").alias("score")
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
