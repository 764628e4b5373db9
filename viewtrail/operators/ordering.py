"""Numbering rows within groups when a group may be huge.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task. Access logs are skewed (a monitoring account can make a tenth
or more of all lines), so a whole-history ordering per viewer must not do
that. :func:`number_within` computes the same numbering with a sort that
splits any group across many tasks:

1. ``repartitionByRange`` on (group, order) columns and a sort within each
   partition. Spark samples the keys, so one group spans as many partitions
   as its size needs. The sorted partitions are checkpointed once to the
   session's checkpoint directory: every later step reads the very same
   partitions (a second range shuffle would sample different bounds), and
   the lineage is cut, so a lost executor does not redo the sort.
2. Inside each sorted partition, an Arrow-batched scan numbers the rows of
   each run of equal groups and carries the previous row's values.
3. Only the first run of a partition can continue a group from earlier
   partitions. A correction table with one row per partition (its first
   group, the count of that group in earlier partitions, and the previous
   partition's last row) is built from small aggregates and broadcast;
   its size is bounded by the number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_vt_part"
_LOCAL = "_vt_local"
_POS = "_vt_pos"


def _run_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Boolean mask: True where a row's group differs from the row before it."""
    n = batch.num_rows
    new = np.zeros(n, dtype=bool)
    if n == 0:
        return new
    new[0] = True
    if n == 1:
        return new
    for name in group_cols:
        col = batch.column(batch.schema.get_field_index(name))
        a, b = col.slice(1), col.slice(0, n - 1)
        differs = pc.fill_null(pc.not_equal(a, b), False)
        one_null = pc.xor(pc.is_null(a), pc.is_null(b))
        changed = pc.or_(differs, one_null).to_numpy(zero_copy_only=False)
        new[1:] |= changed
    return new


def _row_key(batch: pa.RecordBatch, group_cols: Sequence[str], i: int) -> tuple:
    return tuple(batch.column(batch.schema.get_field_index(c))[i].as_py() for c in group_cols)


def _local_numbering(group_cols: Sequence[str], prev_cols: Sequence[str], prev_names: Sequence[str]):
    """Per-partition scan: number rows within runs of equal groups, carry previous values."""

    def scan(batches):
        carry_key = None
        carry_count = 0
        carry_prev: dict[str, object] = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            new = _run_starts(batch, group_cols)
            first_key = _row_key(batch, group_cols, 0)
            continues = carry_key is not None and first_key == carry_key
            new[0] = not continues
            run_id = np.cumsum(new) - 1
            starts = np.flatnonzero(new)
            if len(starts) == 0 or starts[0] != 0:
                starts = np.concatenate([[0], starts])
                run_id = run_id + 1
            local = np.arange(n, dtype=np.int64) - starts[run_id] + 1
            if continues:
                local[run_id == 0] += carry_count
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            arrays.append(pa.array(local, type=pa.int64()))
            names.append(_LOCAL)
            new_mask = pa.array(new)
            for col_name, out_name in zip(prev_cols, prev_names):
                col = batch.column(batch.schema.get_field_index(col_name))
                head = pa.array([carry_prev.get(col_name) if continues else None], type=col.type)
                shifted = pa.concat_arrays([head, col.slice(0, n - 1)])
                arrays.append(pc.if_else(new_mask, pa.nulls(n, type=col.type), shifted))
                names.append(out_name)
            carry_key = _row_key(batch, group_cols, n - 1)
            carry_count = int(local[-1])
            for col_name in prev_cols:
                col = batch.column(batch.schema.get_field_index(col_name))
                carry_prev[col_name] = col[n - 1].as_py()
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return scan


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    *,
    name: str = "rank",
    prev_cols: Sequence[str] = (),
    prev_prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT): 1, 2, 3 ... within each group in ``order``.

    Equivalent to ``row_number() OVER (PARTITION BY group_cols ORDER BY
    order)``, where ``order`` holds column names (ascending) or sort
    expressions such as ``F.col("date").desc()``, but no group is ever held
    by a single task. For each column ``c`` in ``prev_cols`` it also adds
    ``prev_prefix + c``: the value of ``c`` on the previous row of the same
    group, NULL on a group's first row (a skew-safe ``lag``). Rows tied on
    every order column get distinct numbers in an unspecified order, as with
    ``row_number``. Without ``partitions`` the range shuffle is sized by
    adaptive execution; the checkpoint fixes the partitions either way.
    """
    group_cols = list(group_cols)
    sort_keys = [*group_cols, *order]
    prev_cols = list(prev_cols)
    prev_names = [prev_prefix + c for c in prev_cols]
    columns = df.columns

    ranged = (
        (df.repartitionByRange(partitions, *sort_keys) if partitions else df.repartitionByRange(*sort_keys))
        .sortWithinPartitions(*sort_keys)
        .checkpoint(eager=True)
        .withColumns({_PART: F.spark_partition_id(), _POS: F.monotonically_increasing_id()})
    )

    # One row per non-empty partition: its first group and its last row. The
    # checkpointed partitions are stored in sort order, so a row's position
    # within its partition is stable and marks the first and last rows.
    bounds = ranged.groupBy(_PART).agg(
        F.min(F.struct(_POS, *group_cols)).alias("_first"),
        F.max(F.struct(_POS, *dict.fromkeys([*group_cols, *prev_cols]))).alias("_last"),
    )
    firsts = bounds.select(_PART, *[F.col(f"_first.{c}").alias(c) for c in group_cols])
    first_groups = firsts.select(*group_cols).distinct()

    # Rows of the groups that open some partition, counted per partition; at
    # most about two rows per partition, since runs are contiguous.
    spans = (
        ranged.join(F.broadcast(first_groups), group_cols, "left_semi")
        .groupBy(_PART, *group_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = spans.select(
        _PART, *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )

    # The previous non-empty partition's last row, for the carried values.
    prior = Window.orderBy(_PART)
    previous_last = bounds.select(_PART, F.lag("_last").over(prior).alias("_prev_last"))

    fix = (
        firsts.join(offsets, [_PART, *group_cols], "left")
        .join(previous_last, _PART, "left")
        .select(
            _PART,
            *[F.col(c).alias(f"_fg_{c}") for c in group_cols],
            F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"),
            *[
                F.when(
                    F.struct(*[F.col(f"_prev_last.{g}") for g in group_cols])
                    == F.struct(*[F.col(g) for g in group_cols]),
                    F.col(f"_prev_last.{c}"),
                ).alias(f"_fp_{c}")
                for c in prev_cols
            ],
        )
    )

    out_schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(_LOCAL, T.LongType(), False)]
        + [T.StructField(n, ranged.schema[c].dataType, True) for c, n in zip(prev_cols, prev_names)]
    )
    scanned = ranged.mapInArrow(
        _local_numbering(group_cols, prev_cols, prev_names), out_schema
    )

    joined = scanned.drop(_POS).join(F.broadcast(fix), _PART, "left")
    in_first_run = F.coalesce(
        F.struct(*[F.col(c) for c in group_cols])
        == F.struct(*[F.col(f"_fg_{c}") for c in group_cols]),
        F.lit(False),
    )
    number = F.col(_LOCAL) + F.when(in_first_run, F.col("_offset")).otherwise(F.lit(0))
    carried = [
        F.when(in_first_run & (F.col(_LOCAL) == 1), F.col(f"_fp_{c}"))
        .otherwise(F.col(n))
        .alias(n)
        for c, n in zip(prev_cols, prev_names)
    ]
    return joined.select(*columns, number.cast("bigint").alias(name), *carried)
