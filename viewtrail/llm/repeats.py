"""Removing passages that occur more than once in a corpus.

A stretch of ``length`` bytes is repeated if the same bytes also start anywhere
else, in another text or in the same one. Every byte that a repeated stretch
covers is removed.

Suffixes are held in a family of suffix arrays: texts arrive in batches, each
batch gets an array of its own, the array is merge-scanned against the arrays
that exist, and arrays of one size merge, so that their number grows with the
logarithm of the batches. An array is ordered by fingerprints of the suffixes'
first ``length`` bytes, which keeps equal ones side by side and 8 bytes long.

Few suffixes have to go there. Among the shorter strings (``gram`` bytes) in a
stretch, the one with the smallest hash is its anchor; equal stretches have
equal anchors at the same place. Neighbouring stretches share an anchor and form
a run. If a run's anchor occurs once in the corpus, none of its stretches is
repeated. If the whole run occurs again, all of them are. Only runs that share
an anchor but differ around it are looked at start by start. Strings count as
equal if two 64-bit hashes of them are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.llm.common import saved
from viewtrail.llm.words import BASE, mixed

LENGTH = 400
GRAM = 300
BATCHES = 4
#: Starts whose stretches are hashed at a time; bounds memory for texts of any length.
PIECE = 1 << 20

KEY = ["doc_id", "content"]
RUNS = "doc_id bigint, content bigint, gram bigint, run bigint, start bigint, n bigint"
REMOVED = "array<struct<start:bigint,end:bigint>>"


class Rolling:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.undo = np.full(len(data) + 1, BASE, np.uint64), np.full(len(data) + 1, pow(BASE, -1, 2**64), np.uint64)
        powers[0] = self.undo[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.undo, out=self.undo)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:-1], dtype=np.uint64)])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each place on where as many are left."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.undo[:-length])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def whole_stretches(bounds: np.ndarray, first: int, count: int, length: int) -> np.ndarray:
    """Which of ``count`` places from ``first`` on start ``length`` bytes that lie in one text."""
    inside = np.ones(count, bool)
    for end in bounds[np.searchsorted(bounds, first, "right") : np.searchsorted(bounds, first + count + length)]:
        inside[max(0, end - length + 1 - first) : max(0, end - first)] = False
    return inside


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, run hash, first start, starts) of all runs of stretches in texts laid end to end."""
    for first in range(0, len(data) - length + 1, PIECE):
        piece = Rolling(data[first : first + PIECE + length - 1])
        grams = piece.every(gram)
        bits = np.uint64(PIECE.bit_length())  # for the place, which settles ties
        least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < length - gram + 1:
            step = min(reach, length - gram + 1 - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        inside = whole_stretches(bounds, first, len(least), length)
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
        ends = np.concatenate([new[1:], [len(least)]])
        starts, ends = new[inside[new]], ends[inside[new]]
        anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        # The anchor's place is part of what makes two runs equal.
        runs = mixed(piece.between(starts, ends + length - 1) + (anchors - starts).astype(np.uint64))
        yield grams[anchors], runs, first + starts, ends - starts


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column's values laid end to end, and the bounds of the values."""
    values = [v.as_py() for v in column]
    return np.frombuffer(b"".join(values), np.uint8), np.concatenate([[0], np.cumsum([len(v) for v in values], dtype=np.int64)])


def _small_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the values of one binary column take about ``size`` bytes; longer values stand alone."""
    for batch in batches:
        lengths = np.cumsum([len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)], dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(lengths, (lengths[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def find_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of all texts (doc_id, content, bytes)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_slices(batches, 2):
            data, bounds = _joined(batch.column(2))
            for grams, runs, starts, n in anchored_runs(data, bounds, length, gram):
                text = np.searchsorted(bounds, starts, "right") - 1
                keys = [batch.column(k).take(pa.array(text)) for k in (0, 1)]
                values = [grams.view(np.int64), runs.view(np.int64), starts - bounds[text], n]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, values)], [*KEY, "gram", "run", "start", "n"])

    return texts.filter(F.length("bytes") >= length).mapInArrow(scan, RUNS)


def suffixes_of(regions: DataFrame, length: int) -> DataFrame:
    """One row for each suffix start in ``regions`` (gram, run, bytes): its place in the run and its fingerprint."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_slices(batches, 2, PIECE):
            data, bounds = _joined(batch.column(2))
            starts = np.flatnonzero(whole_stretches(bounds, 0, len(data) - length + 1, length))
            region = np.searchsorted(bounds, starts, "right") - 1
            keys = [batch.column(k).take(pa.array(region)) for k in (0, 1)]
            values = [(starts - bounds[region]).astype(np.int32), Rolling(data).every(length)[starts].view(np.int64)]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, values)], ["gram", "run", "place", "suffix"])

    return regions.mapInArrow(scan, "gram bigint, run bigint, place int, suffix bigint")


class SuffixArrays:
    """A family of suffix arrays that takes in batches and tells what repeats."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []  # (batches held, array), largest first
        self.matches: list[DataFrame] = []  # between a batch and a level that it did not merge with

    def _stored(self, suffixes: DataFrame, again: Column) -> DataFrame:
        array = suffixes.groupBy("gram", "suffix").agg(again.alias("again")).sortWithinPartitions("gram", "suffix")
        return saved(self.spark, array, "suffix-array")

    def add(self, suffixes: DataFrame) -> None:
        """Take in a batch (gram, suffix): merge it with the levels of its size, and scan the others for matches."""
        batch = merged = self._stored(suffixes, F.count("*") > 1)
        size = 1
        while self.levels and self.levels[-1][0] == size:
            merged = self._stored(merged.union(self.levels.pop()[1]), F.max("again") | (F.count("*") > 1))
            size *= 2
        for _, level in self.levels:
            match = batch.select("gram", "suffix").hint("merge").join(level.select("gram", "suffix"), ["gram", "suffix"])
            self.matches.append(saved(self.spark, match, "suffix-matches"))
        self.levels.append((size, merged))

    def repeated(self) -> DataFrame:
        """The suffixes (gram, suffix) that occur more than once in all batches together."""
        found = [level.filter("again").select("gram", "suffix") for _, level in self.levels]
        return reduce(DataFrame.union, [*found, *self.matches]).distinct()


def repeated_starts(texts: DataFrame, length: int, gram: int, batches: int) -> DataFrame:
    """Where repeated stretches start in ``texts``: (doc_id, content, starts: array of (start, n) in a row)."""
    spark = texts.sparkSession
    runs = find_runs(texts, length, gram)
    anchors = runs.groupBy("gram").agg(F.count("*").alias("times"), F.min("run").alias("low"), F.max("run").alias("high"))
    shared = saved(spark, anchors.filter("times > 1").select("gram", (F.col("low") != F.col("high")).alias("differ")), "shared-anchors")
    runs = saved(spark, runs.join(shared, "gram"), "shared-runs")

    # One of each kind of run that differs from another with its anchor, with its bytes.
    kinds = runs.filter("differ").groupBy("gram", "run").agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "start", "n")).alias("at"))
    kinds = saved(spark, kinds, "run-kinds")
    wanted = kinds.groupBy(*[F.col(f"at.{k}").alias(k) for k in KEY]).agg(F.collect_list(F.struct("gram", "run", "at.start", "at.n")).alias("wanted"))
    regions = (
        texts.join(wanted, KEY)
        .select("bytes", F.explode("wanted").alias("w"))
        .select("w.gram", "w.run", F.expr(f"substring(bytes, cast(w.start + 1 as int), cast(w.n + {length - 1} as int))").alias("bytes"))
    )
    suffixes = saved(spark, suffixes_of(regions, length), "suffixes")

    arrays = SuffixArrays(spark)
    for batch in range(batches):
        arrays.add(suffixes.filter(F.pmod("run", F.lit(batches)) == batch).select("gram", "suffix"))
    places = (
        suffixes.join(arrays.repeated(), ["gram", "suffix"])
        .groupBy("gram", "run")
        .agg(F.collect_set("place").alias("places"))  # at most length - gram + 1
    )
    kinds = saved(spark, kinds.select("gram", "run", (F.col("times") > 1).alias("whole")).join(places, ["gram", "run"], "left"), "repeated-places")
    whole = F.array(F.struct("start", "n"))
    single = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).cast("bigint").alias("n")))
    starts = F.when(~F.col("differ") | F.col("whole"), whole).otherwise(single)
    return (
        runs.join(kinds, ["gram", "run"], "left")
        .select(*KEY, starts.alias("starts"))
        .filter("size(starts) > 0")
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def remove_repeats(docs: DataFrame, *, length: int = LENGTH, gram: int = GRAM, batches: int = BATCHES) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that repeated stretches of ``length`` bytes cover.

    Returns doc_id, n_bytes, removed (array of start and end of each removed
    passage, in bytes of the UTF-8 text, end exclusive) and kept (binary: what is
    left, joined; a cut may go through a character). One row for each row of
    ``docs``: repeated rows repeat each other's text and so lose it. A null text
    counts as empty; a null doc_id is allowed; other columns are not used.
    """
    data = F.coalesce(docs["text"], F.lit("")).cast("binary")
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.xxhash64(data).alias("content"), data.alias("bytes"))
    keyed = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))  # with its content, enough to find a text again
    starts = repeated_starts(keyed, length, gram, batches).withColumnRenamed("doc_id", "_doc")
    marked = texts.join(starts, (F.coalesce(texts["doc_id"], F.lit(-1)) == starts["_doc"]) & (texts["content"] == starts["content"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_slices(batches, 1):
            removed, kept = [], []
            for value, found in zip(batch.column(1), batch.column(2)):
                text, spans = value.as_py(), []
                if found.is_valid:
                    first, n = (found.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(first)
                    first, last = first[order], np.maximum.accumulate((first + n)[order]) + length - 1
                    new = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1]]))
                    spans = list(zip(first[new].tolist(), last[np.concatenate([new[1:], [len(first)]]) - 1].tolist()))
                removed.append([{"start": a, "end": b} for a, b in spans])
                edges = [0, *(e for span in spans for e in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(v.as_py()) for v in batch.column(1)], pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )

    return marked.select(texts["doc_id"], "bytes", "starts").mapInArrow(cut, f"doc_id bigint, n_bytes bigint, removed {REMOVED}, kept binary")
