"""Chat logs as training text, without the snapshots that longer logs contain.

Services often log a conversation anew after every turn. Every prefix of a
conversation gets a hash that rolls on from turn to turn; a conversation
whose hash equals that of a proper prefix of another one is a snapshot of
it and is dropped. What remains is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.llm.common import saved
from viewtrail.operators.ordering import number_within

#: Turns in one stretch of a running hash, and in one part of rendered text.
STRETCH = 256


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) with place (1, 2 ...), and hashes h1 and h2 of all turns up to it.

    Turns are combined by exclusive or of hashes that include their place.
    That way a conversation of any length is hashed in stretches, in
    parallel, and the stretches' totals are then rolled on.
    """
    spark = conversations.sparkSession
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    placed = number_within(turns, ["conv_id"], ["turn", "role", "text"], name="place")
    hashed = saved(
        spark,
        placed.withColumns({"stretch": F.floor((F.col("place") - 1) / STRETCH), "h1": _turn_hash(1), "h2": _turn_hash(2)}),
        "turns",
    )
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
        .select(F.col("conv_id").alias("conv"), F.col("stretch").alias("at"), *[F.coalesce(F.bit_xor(h).over(before), F.lit(0)).alias(f"before_{h}") for h in ("h1", "h2")])
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.withColumns({h: F.bit_xor(h).over(within) for h in ("h1", "h2")})
    return (
        rolled.join(carried, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("at")))
        .withColumns({h: F.col(h).bitwiseXOR(F.col(f"before_{h}")) for h in ("h1", "h2")})
        .select("conv_id", "turn", "role", "text", "place", "stretch", "h1", "h2")
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """The turns, with their place, of conversations that are no prefix of another.

    Of equal conversations the one with the smallest id stays. Turns are
    ordered by turn, role and text, null first; rows repeated in full count
    once, and null roles and texts equal only each other. Turns with a null
    conv_id are one conversation.
    """
    turns = saved(conversations.sparkSession, prefix_hashes(conversations), "prefixes")
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("end"))
    whole = ends.groupBy("end").agg(F.min(F.struct("conv_id")).alias("first")).select("end.*", "first.conv_id")
    last = ends.select(F.col("conv_id").alias("conv"), F.col("end.place").alias("last"))
    inner = (
        turns.join(last, F.col("conv_id").eqNullSafe(F.col("conv"))).filter("place < last").select("place", "h1", "h2").distinct()
    )
    kept = whole.join(inner, ["place", "h1", "h2"], "left_anti").select(F.col("conv_id").alias("conv"))
    return turns.join(kept, F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi").select("conv_id", "turn", "role", "text", "place", "stretch")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation part: conv_id, part, n_turns, text.

    A turn is written as ``<|im_start|>role``, its text on the next lines
    and ``<|im_end|>``. Parts hold up to ``STRETCH`` turns, so that nothing
    depends on how long a conversation is; joined in order they are the
    whole. Those marks inside a text get a space after their first
    character, so no text can pose as another turn. A null role is written
    as ``unknown``, a null text as an empty one.
    """
    safe = lambda c, other: F.regexp_replace(F.coalesce(c, F.lit(other)), r"<\|(im_start|im_end)\|>", "< |$1|>")
    turn = F.concat(F.lit("<|im_start|>"), safe("role", "unknown"), F.lit("\n"), safe("text", ""), F.lit("<|im_end|>\n"))
    parts = turns.groupBy("conv_id", F.col("stretch").alias("part")).agg(F.array_sort(F.collect_list(F.struct("place", turn.alias("turn")))).alias("turns"))
    return parts.select("conv_id", "part", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.turn", "").alias("text"))
