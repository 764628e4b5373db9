"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.sources.tables import fresh_output_path, read_table

__all__ = ["cuts_at_or_below", "fresh_output_path", "order_slices", "read_table", "row_key", "saved", "text_chunks"]


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps then read only the columns they need, and a lost executor
    costs no recomputation of what came before.
    """
    path = fresh_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame, *content: str) -> Column:
    """``doc_id``, or for rows without one a number from 2**62 on that the columns ``content`` fix."""
    own = F.xxhash64(*(docs[c] for c in content)).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return F.coalesce(docs["doc_id"].cast("bigint"), own)


def text_chunks(column: pa.Array, chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of a string column as (first row, texts), null as '', each of about ``chars``
    code points; a longer text is a run of its own and never cut."""
    texts, size, first = [], 0, 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > chars:
            yield first, texts
            texts, size, first = [], 0, i
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def cuts_at_or_below(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``key``, by binary search; 0 for null."""
    if not cuts:
        return F.lit(0)
    table = F.lit(np.array(cuts, dtype=np.int64))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at),
    )


def order_slices(docs: DataFrame, key: str, rows: int) -> list[int]:
    """Cut points that deal ``docs`` into runs of consecutive ``key`` values, about ``rows`` rows each.

    Reads the key column alone. Only the balance of the slices depends on
    the quantiles' precision, never which slice order is right.
    """
    slices = math.ceil(docs.select(key).count() / rows)
    if slices < 2:
        return []
    at = [i / slices for i in range(1, slices)]
    found = docs.agg(F.percentile_approx(key, at, max(10_000, 20 * slices))).first()[0]
    return sorted(set(found or []))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, regrouped into tables of about ``rows`` rows that never split a group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            count += held[-1].num_rows
            if count < rows:
                continue
            table = pa.Table.from_batches(held)
            differs = np.zeros(count, bool)
            for key in keys:
                values = table[key].to_numpy()
                differs |= values != values[-1]
            end = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if end:
                yield table.slice(0, end)
                held = table.slice(end).to_batches()
                count -= end
    if count:
        yield pa.Table.from_batches(held)
