"""Repairing conversations, against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from viewtrail.llm import turn_repair

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    said = set()
    for _, role, text in turns:
        body = text.strip(SPACE)
        yield "blank" if not body else "duplicate" if (role, text) in said else "truncated" if body[-1] not in ".!?" else None
        said.add((role, text))


def cheapest(turns, found):
    """The least (cost, edits) of all ways to repair, with the turns that remain."""
    behind = {state: None for state in DUE} | {"": (0, "", []), "a": (0, "", [])}

    def with_insertions(ways):
        for _ in range(3):
            for state, due in DUE.items():
                if ways[due]:
                    cost, edits, left = ways[due]
                    ways[state] = min(filter(None, [ways[state], (cost + 2, "I" + edits, [(ROLES[due], ""), *left])]), key=lambda w: w[:2])
        return ways

    best = with_insertions(behind)
    for (_, role, text), fault in zip(reversed(turns), reversed(found)):
        now = {}
        for state, due in DUE.items():
            cost, edits, left = best[state]
            ways = [(cost + 3, "D" + edits, left)]
            if fault in (None, "truncated"):
                more = fault == "truncated"
                cost, edits, left = best[due]
                ways.append((cost + 2 + more, "R" + edits, [(ROLES[due], text), *left]))
                if role[:1] == due or (state, role[:1]) == ("", "s"):
                    cost, edits, left = best[role[:1]]
                    ways.append((cost + more, "K" + edits, [(role, text), *left]))
            now[state] = min(ways, key=lambda w: w[:2])
        best = with_insertions(now)
    return best[""]


def report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found, numbers = list(faults(turns)), [t[0] for t in turns if t[0] is not None]
    cost, edits, left = cheapest(turns, found)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(found.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(3)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = [a + b for a in ("Yes.", "No.", "Why?", "well", "", " ", "Ok!\n") for b in ("", " So.", "and")]
    rows = [
        (conv, None if pick.random() < 0.05 else turn + turn // 7, roles[pick.integers(7)], None if pick.random() < 0.05 else texts[pick.integers(21)])
        for conv in range(50) for turn in range([1, 2, 6, 40][conv % 4])
    ]
    rows += [(90, t, "tool", f"Line {t}.") for t in range(60)]  # from no state do the costs even out
    return rows + [(91, t, "user", "Hello.") for t in range(60)] + [(None, 1, "system", "Be brief."), (92, None, "user", "x.")]


@pytest.mark.parametrize("chunk", [3, 1000])
def test_repairs_are_the_cheapest(spark, rows, chunk):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, conv string, position int")
    edits = turn_repair.repair_edits(table.repartition(6), chunk=chunk).persist()
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(edits).collect()}
    by_conversation: dict = {}
    for conv, turn, role, text in rows:
        by_conversation.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert got == {conv: report(turns) for conv, turns in by_conversation.items()}
    left: dict = {}
    for r in turn_repair.repaired_turns(edits).orderBy("position", "part").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in left.items()} == {
        c: r[-1] for c, r in got.items() if r[-1] != hashlib.sha256(b"").hexdigest()
    }


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert turn_repair.repair_report(turn_repair.repair_edits(table)).count() == 0
