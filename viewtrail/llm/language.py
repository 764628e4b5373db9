"""Language identification by rank-order profiles.

A language's profile is its most frequent letter n-grams (one to three
characters, word ends included), most frequent first. A text is ranked the
same way and gets the language whose profile has the smallest out-of-place
distance: the sum, over the text's n-grams, of how far apart the two ranks
are, or the profile's length where the language lacks the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.common import text_chunks
from viewtrail.llm.words import code_points, marked

UNDETERMINED = "und"
#: N-grams in a profile, and of a text that are compared with it.
PROFILE = 400
#: Texts of each language that a profile is learned from, on average; its n-gram ranks no longer move with more.
SAMPLE = 3000

VERDICT = "lang_pred string, score double"


#: Stands for everything that is not a letter.
GAP = 1


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct n-grams, 21 bits a character, and their counts."""
    codes, bounds = code_points([t.lower() + " " for t in texts])
    letters = np.where(marked(codes, str.isalpha), codes, GAP).astype(np.int64)
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = np.concatenate([[GAP], letters[start:end]])
        pairs = own[:-1] << 21 | own[1:]
        triples = own[:-2] << 42 | pairs[1:]
        yield np.unique(
            np.concatenate([own[own > GAP], pairs[(own[:-1] > GAP) | (own[1:] > GAP)], triples[own[1:-1] > GAP]]), return_counts=True
        )


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, ngram, n: n-grams of a batch of (lang, text), added up by language."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist())
        grams: dict[str, list] = {}
        for first, texts in text_chunks(batch.column(1)):
            for lang, found in zip(langs[first:], _ngrams(texts)):
                grams.setdefault(str(lang), []).append(found)
        for lang, found in grams.items():
            values, inverse = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([c for _, c in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(n)], ["lang", "ngram", "n"])


class Profiles:
    """The learned languages: each one's rank for every n-gram in any profile."""

    def __init__(self, ranked: list[tuple[str, int, int]]):
        self.langs = sorted({lang for lang, _, _ in ranked})
        self.ngrams = np.unique(np.array([g for _, g, _ in ranked], np.int64))
        self.ranks = np.full((len(self.ngrams) + 1, len(self.langs)), -1, np.int64)  # the last row is for unknown n-grams
        for lang, ngram, rank in ranked:
            self.ranks[np.searchsorted(self.ngrams, ngram), self.langs.index(lang)] = rank

    def classify(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        for values, counts in _ngrams(texts):
            if not len(values) or not self.langs:
                yield UNDETERMINED, 0.0
                continue
            top = values[np.lexsort((values, -counts))[:PROFILE]]
            at = np.searchsorted(self.ngrams, top)
            at[self.ngrams[np.minimum(at, len(self.ngrams) - 1)] != top] = len(self.ngrams)
            ranks = self.ranks[at]
            apart = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
            best = int(np.argmin(apart))
            yield self.langs[best], 1 - float(apart[best]) / (PROFILE * len(top))


def learn_profiles(labelled: DataFrame, *, sample: int = SAMPLE) -> Profiles:
    """Profiles of every language in ``labelled`` (text, lang); rows without a language are left out.

    Languages with more than ``sample`` texts are learned from about so many
    of them, chosen by a hash of the text, so equal inputs give equal profiles.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    rates = {r["lang"]: sample / r["count"] for r in known.groupBy("lang").count().collect()}
    if not rates:
        return Profiles([])
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))
    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < rate * 1_000_003)
    counts = chosen.select("lang", "text").mapInArrow(_counts, "lang string, ngram bigint, n bigint")
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "ngram")
    ranked = (
        counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .filter(F.col("rank") < PROFILE)
    )
    return Profiles([(r["lang"], r["ngram"], r["rank"]) for r in ranked.collect()])


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct (lang_pred, score) for each text.

    ``score`` is 1 for ranks equal to the profile's and 0 for no n-gram in
    common. Texts that are null or have no letter get ``und`` and 0. Equal
    distances go to the language first in alphabetical order.
    """

    @F.arrow_udf(VERDICT)
    def classify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [v for _, texts in text_chunks(column) for v in profiles.classify(texts)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return classify(text)
