"""Repairing chat logs: turns that are blank, repeated, cut off, missing or have a wrong role.

A sound conversation is an optional system turn and then user and assistant in
turn, told by the first letters of their roles, ending with the assistant; it may
be empty. The cheapest edits that make one are found by dynamic programming, from
the last turn to the first: each turn has a vector with the least cost from there
on for every state the conversation can be in before it.

A conversation of any length is cut into chunks that are worked on at once. Each
starts from a guess of the vector behind it. Passes of repair then rerun the chunks
whose guess was wrong, until no vector changes by more than a constant; a constant
does not change which edits are cheapest, and after a few turns the guess hardly
ever matters. The edits are then traced forward through the chunks, for every state
a chunk can be entered in, and the chunks are stitched together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import saved
from viewtrail.operators.ordering import number_within

CHUNK = 16_384
SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: States before a turn: nothing yet, after the system, user and assistant turn. An inserted or
#: changed turn gets the role that is due.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM} | {(state, "ua"[due - USER]): due for state, due in enumerate(DUE)}
#: Least costs at the end of a conversation.
END = (0, 2 * INSERT, INSERT, 0)
BEHIND_ALL = 2**62


@lru_cache(None)
def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs before a turn (its role's first letter, upper case if it is cut off) from those after it."""
    cut_off = CUT_OFF * turn.isupper()
    costs = []
    for state, due in enumerate(DUE):
        kept = KEPT.get((state, turn.lower()))
        ways = [DELETE + after[state], cut_off + REROLE + after[due]]
        costs.append(min(ways if kept is None else [*ways, cut_off + after[kept]]))
    for state in (USER, ASSISTANT, START, SYSTEM):  # or insert turns first
        costs[state] = min(costs[state], INSERT + costs[DUE[state]], 2 * INSERT + costs[DUE[DUE[state]]])
    return tuple(costs)


@lru_cache(None)
def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def edits_at(turn: str, after: tuple[int, ...], state: int) -> tuple[str, int, tuple]:
    """Edits up to and at a turn, the state then, and the roles of the turns that remain (None: its own)."""
    costs, cut_off = costs_before(turn, after), CUT_OFF * turn.isupper()
    edits, roles = "", []
    while True:
        due, kept = DUE[state], KEPT.get((state, turn.lower()))
        if costs[state] == DELETE + after[state]:
            return edits + "D", state, tuple(roles)
        if costs[state] == INSERT + costs[due]:
            edits, state = edits + "I", due
            roles.append(NAMES[due])
        elif kept is not None and costs[state] == cut_off + after[kept]:
            return edits + "K", kept, (*roles, None)
        else:
            return edits + "R", due, (*roles, NAMES[due])


def vectors(turns: str, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The level vectors before each turn and behind the last."""
    found = [behind]
    for turn in reversed(turns):
        found.append(level(costs_before(turn, found[-1])))
    return found[::-1]


def _settled_vectors(chunks: DataFrame) -> DataFrame:
    """``chunks`` (conv, chunk, turns) with the vector ``behind`` each."""
    spark = chunks.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = []
            for turns, behind, old in zip(*(batch.column(c).to_pylist() for c in ("turns", "behind", "before"))):
                before.append(old or list(vectors(turns, tuple(behind))[0]))
            yield batch.set_column(batch.schema.get_field_index("before"), "before", pa.array(before, pa.list_(pa.int32())))

    guess = F.array(*map(F.lit, END)).cast("array<int>")
    state = chunks.select("conv", "chunk", "turns", guess.alias("behind"), F.lit(None).cast("array<int>").alias("before"))
    while True:
        state = saved(spark, state.mapInArrow(run, state.schema), "chunk-costs")
        following = state.select("conv", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("found"))
        wrong = F.col("found").isNotNull() & (F.col("found") != F.col("behind"))
        joined = state.join(following.filter("chunk >= 0"), ["conv", "chunk"], "left").withColumn("wrong", wrong)
        if joined.filter("wrong").isEmpty():
            return state.drop("before")
        state = joined.select(
            "conv", "chunk", "turns", F.when(F.col("wrong"), F.col("found")).otherwise(F.col("behind")).alias("behind"),
            F.when(~F.col("wrong"), F.col("before")).alias("before"),
        )


def trace(turns: str, behind: tuple[int, ...], state: int) -> tuple[int, list[str], list[tuple]]:
    """The state behind the turns, and the edits and remaining roles at each."""
    edits, roles = [], []
    for turn, after in zip(turns, vectors(turns, behind)[1:]):
        edit, state, left = edits_at(turn, after, state)
        edits.append(edit)
        roles.append(left)
    return state, edits, roles


def _entered(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the state ``entry`` in which each is entered."""
    spark = chunks.sparkSession

    @F.udf("array<int>")
    def exits(turns, behind):
        return [trace(turns, tuple(behind), state)[0] for state in range(4)]

    guess = F.when(F.col("chunk") == 0, START).otherwise(ASSISTANT)
    state = saved(spark, chunks.select("conv", "chunk", exits("turns", "behind").alias("exits"), guess.alias("entry")), "chunk-exits")
    while True:
        earlier = state.select("conv", (F.col("chunk") + 1).alias("chunk"), F.get("exits", F.col("entry")).alias("found"))
        joined = state.join(earlier, ["conv", "chunk"], "left")
        if joined.filter("found != entry").isEmpty():
            return chunks.join(state, ["conv", "chunk"])
        state = saved(spark, joined.select("conv", "chunk", "exits", F.coalesce("found", "entry").alias("entry")), "chunk-exits")


def repair_edits(conversations: DataFrame, *, chunk: int = CHUNK) -> DataFrame:
    """The cheapest edits that make every conversation (conv_id, turn, role, text) sound.

    Turns are in order of ``turn``, null first, then role and text. The first of
    these is a turn's ``fault``: ``blank`` (only white space), ``duplicate`` (role
    and text occurred earlier) or ``truncated`` (does not end with ``.``, ``!`` or
    ``?``). Blank and duplicate turns are deleted. Others are kept (K, free), deleted (D,
    3) or get the role that is due (R, 2), one more if they are truncated and
    stay; turns without text are inserted (I, 2). Of equally cheap repairs the one
    whose letters come first in the alphabet is taken.

    Returns a row per turn: conv_id, position (from 1), turn, role, text, previous
    (first letter of the role before), fault, edit (letters, insertions before the
    turn included) and roles (of the turns that come of it; null: its own).
    Insertions at the end of a conversation have a row of their own without a text. A
    null role or text counts as one space; rows without a conv_id form one
    conversation; other columns are not used.
    """
    spark = conversations.sparkSession
    space = F.lit(" ")
    rows = conversations.select(
        conversations["conv_id"].cast("bigint").alias("conv_id"), conversations["turn"].cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    rows = rows.withColumns({"conv": F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "initial": F.substring("role", 1, 1)})
    order = [F.asc_nulls_first("turn"), "role", "text"]
    rows = number_within(rows, ["conv"], order, name="position", prev_cols=["initial"]).withColumnRenamed("prev_initial", "previous")
    rows = saved(spark, rows, "turns")

    said = F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"), 256)
    ending = F.rtrim("text", F.lit(SPACE))
    turns = rows.select("conv", "position", "initial", said.alias("said"), ending.alias("ending"))
    first = turns.groupBy("conv", "said").agg(F.min("position").alias("first"), F.count("*").alias("times")).filter("times > 1")
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("position") > F.col("first"), "duplicate")
        .when(~F.substring("ending", -1, 1).isin(".", "!", "?"), "truncated")
    )
    turns = saved(spark, turns.join(first, ["conv", "said"], "left").select("conv", "position", "initial", fault.alias("fault")), "turn-faults")

    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    usable = turns.filter(F.coalesce("fault", F.lit("")).isin("", "truncated"))
    usable = usable.select("conv", "position", F.when(F.col("fault").isNull(), letter).otherwise(F.upper(letter)).alias("letter"))
    usable = number_within(usable, ["conv"], ["position"], name="seat")
    chunks = (
        usable.groupBy("conv", F.expr(f"(seat - 1) div {chunk}").alias("chunk"))
        .agg(F.array_sort(F.collect_list(F.struct("position", "letter"))).alias("all"))  # at most ``chunk``
        .select("conv", "chunk", F.col("all.position").alias("positions"), F.array_join("all.letter", "").alias("turns"))
    )
    chunks = saved(spark, chunks, "chunks")
    last = chunks.groupBy("conv").agg(F.max("chunk").alias("last"))
    entered = _entered(_settled_vectors(chunks)).drop("turns", "exits").join(chunks, ["conv", "chunk"]).join(last, "conv")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                state, edits, roles = trace(row["turns"], tuple(row["behind"]), row["entry"])
                positions = row["positions"]
                if row["chunk"] == row["last"] and END[state]:
                    missing = [USER, ASSISTANT][-END[state] // INSERT :]
                    positions, edits, roles = [*positions, BEHIND_ALL], [*edits, "I" * len(missing)], [*roles, [NAMES[m] for m in missing]]
                columns = [[row["conv"]] * len(edits), positions, edits, [list(r) for r in roles]]
                kinds = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv", "position", "edit", "roles"])

    edits = entered.mapInArrow(edited, "conv string, position bigint, edit string, roles array<string>")
    found = turns.select("conv", "position", "fault").join(edits, ["conv", "position"], "full")
    found = rows.drop("initial").join(found, ["conv", "position"], "right")
    found = found.select(
        F.expr("cast(nullif(conv, '') as bigint)").alias("conv_id"), "position", "turn", "role", "text", "previous", "fault",
        F.coalesce("edit", F.lit("D")).alias("edit"), F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
    )
    return saved(spark, found, "turn-edits")


def repaired_turns(edits: DataFrame) -> DataFrame:
    """The turns that remain (conv_id, position, part, role, text); those with equal position are in order of part."""
    own = F.col("edit").rlike("[KR]$") & (F.col("part") == F.size("roles") - 1)
    return edits.select("*", F.posexplode("roles").alias("part", "new")).select(
        "conv_id", "position", "part", F.coalesce("new", "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text")
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    ``gaps`` are turn numbers missing between the smallest and the largest, ``illegal``
    neighbours whose roles don't follow each other, ``audit`` all edits and
    ``repaired_sha256`` the hash of the repaired turns, as ``role:text`` lines.
    A hash needs a conversation's turns one after the other, so one task reads them
    all, but holds only one at a time.
    """
    many = lambda condition: F.coalesce(F.sum(condition.cast("bigint")), F.lit(0)).alias
    fault = lambda name: many(F.col("fault") == name)(name)
    joined = F.concat("previous", F.substring("role", 1, 1))
    # Every edit but K costs 2, a deletion one more.
    cost = 2 * F.length(F.replace("edit", F.lit("K"), F.lit(""))) + F.when(F.col("edit").endswith("D"), 1).when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    counts = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
        fault("blank"), fault("duplicate"), fault("truncated"),
        many(~joined.isin("su", "ua", "au"))("illegal"), F.sum(cost).alias("cost"),
    )
    numbers = edits.filter("turn is not null").groupBy("conv_id", "turn").count().groupBy(F.col("conv_id").alias("own")).agg(F.count("*").alias("numbers"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result():
            return pa.RecordBatch.from_pylist([{"conv_id": conv, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

        schema = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        conv, audit, digest, between = (), [], None, b""
        for batch in batches:
            for own, edit, roles, role, text in zip(*batch.columns):
                if own.as_py() != conv:
                    if digest:
                        yield result()
                    conv, audit, digest, between = own.as_py(), [], hashlib.sha256(), b""
                audit.append(edit.as_py())
                left = roles.as_py()
                for k, new in enumerate(left):
                    body = text.as_py() if k == len(left) - 1 and audit[-1][-1] in "KR" else ""
                    digest.update(between + f"{role.as_py() if new is None else new}:{body}".encode())
                    between = b"\n"
        if digest:
            yield result()

    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "edit", "roles", "role", "text")
    read_through = in_order.mapInArrow(read, "conv_id bigint, audit string, repaired_sha256 string")
    return (
        counts.join(numbers, F.col("conv_id").eqNullSafe(F.col("own")), "left")
        .drop("own")
        .join(read_through.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")))
        .select(
            "conv_id", (F.col("span") - F.coalesce("numbers", F.lit(0))).alias("gaps"),
            "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256",
        )
    )
