"""Line grammar, viewer, page/query split, status and rolled times on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewtrail.functions import clock
from viewtrail.operators import records as rec

K = "opensocial_viewer_id"
PLAIN = 'w001 2012-08-01 10:00:00 192.0.2.1 "GET {}" 200 512 "-" "UA/1.0 (test)" 15'

# Made-up log lines and the six parts each must give (None: does not parse).
GRAMMAR = [
    (PLAIN.format("/top?" + K + "=42"), ["w001", "2012-08-01 10:00:00", "GET", "/top?" + K + "=42", "UA/1.0 (test)", " 15"]),
    ('w1234 2012-08-01 10:00:00 - "POST /a" 500 0 "-" "UA"', ["w1234", "2012-08-01 10:00:00", "POST", "/a", "UA", ""]),
    ('w001 2012-08-01 10:00:00 - "GET /a?x=1 HTTP/1.1" 200 5 "-" "UA"', ["w001", "2012-08-01 10:00:00", "GET", "/a?x=1 HTTP/1.1", "UA", ""]),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA" "extra"', ["w001", "2012-08-01 10:00:00", "GET", "/a", "UA", ' "extra"']),
    ('w001 2012-08-01 10:00:00 - "GET /トップ" 200 5 "-" "UA"', ["w001", "2012-08-01 10:00:00", "GET", "/トップ", "UA", ""]),
    ('w001 2012-13-45 25:61:61 - "GET /a" 200 5 "-" "UA"', ["w001", "2012-13-45 25:61:61", "GET", "/a", "UA", ""]),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "a\\"b"', ["w001", "2012-08-01 10:00:00", "GET", "/a", "a\\", 'b"']),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "" "UA" "extra"', ["w001", "2012-08-01 10:00:00", "GET", "/a", "extra", ""]),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA" 15 ', ["w001", "2012-08-01 10:00:00", "GET", "/a", "UA", " 15"]),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA" 15\r\n', ["w001", "2012-08-01 10:00:00", "GET", "/a", "UA", " 15"]),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "U A"', None),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "" "UA"', None),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" ""', None),
    ('w001 2012-08-01 10:00:00 "GET /a" 200 5 "-" "UA"', None),
    ('w01 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA"', None),
    ('w00001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA"', None),
    (' w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA"', None),
    ("﻿w001 2012-08-01 10:00:00 - \"GET /a\" 200 5 \"-\" \"UA\"", None),
    ("", None),
    ('w001 2012-08-01 10:00:00 - "GET /a" 200 5 "-" "UA"\nw002 x\ny\nz\nq\nr\ns', None),
    ("w001 2012-08-01 10:00:00 - " + '"' * 2 + "x " * 30000, None),
]

# Path, viewer_id, viewer, page, query, status.
PATHS = [
    ("/a?{K}=42&x=1", "42", 42, "/a", "{K}=42&x=1", "ok"),
    ("/a?{K}=42 HTTP/1.1", "42", 42, "/a", "{K}=42 HTTP/1.1", "ok"),
    ("/a??{K}=1", "1", 1, "/a", "{K}=1", "ok"),
    ("/a?b?{K}=1", "1", 1, "/a", "b?{K}=1", "ok"),
    ("?{K}=1", "1", 1, "{K}=1", "", "ok"),
    ("/a?{K}=007", "007", 7, "/a", "{K}=007", "ok"),
    ("/a?{K}=12abc", "12", 12, "/a", "{K}=12abc", "ok"),
    ("/a?{K}=1&{K}=2", "1", 1, "/a", "{K}=1&{K}=2", "ok"),
    ("/a?{K}=&{K}=9", "9", 9, "/a", "{K}=&{K}=9", "ok"),
    ("/a?x_{K}=5", "5", 5, "/a", "x_{K}=5", "ok"),
    ("/{K}=5/a", "5", 5, "/{K}=5/a", "", "ok"),
    ("/a?{K}=2147483647", "2147483647", 2147483647, "/a", "{K}=2147483647", "ok"),
    ("/a?{K}=2147483648", "2147483648", None, "/a", "{K}=2147483648", "viewer_overflow"),
    ("/a?{K}=0", "0", 0, "/a", "{K}=0", "zero_viewer"),
    ("/a?{K}=000", "000", 0, "/a", "{K}=000", "zero_viewer"),
    ("/a", "0", 0, "/a", "", "no_viewer"),
    ("/a?", "0", 0, "/a", "", "no_viewer"),
    ("/a?{K}=-5", "0", 0, "/a", "{K}=-5", "no_viewer"),
    ("/a?{K}%3D5", "0", 0, "/a", "{K}%3D5", "no_viewer"),
    ("/a?b??c?", "0", 0, "/a", "b??c?", "no_viewer"),
    ("??", "0", 0, "", "", "empty_path"),
]

DATES = [
    ("2012-02-29 12:34:56", dt.datetime(2012, 2, 29, 12, 34, 56), True),
    ("2012-02-30 00:00:00", dt.datetime(2012, 3, 1), False),
    ("2012-13-01 00:00:00", dt.datetime(2013, 1, 1), False),
    ("2012-00-00 00:00:00", dt.datetime(2011, 11, 30), False),
    ("2012-08-01 24:00:00", dt.datetime(2012, 8, 2), False),
    ("2012-06-30 23:59:60", dt.datetime(2012, 7, 1), False),
    ("2011-02-29 00:00:00", dt.datetime(2011, 3, 1), False),
    ("2012-04-31 00:00:00", dt.datetime(2012, 5, 1), False),
]


def test_line_grammar(spark):
    df = spark.createDataFrame([(line,) for line, _ in GRAMMAR], "value string")
    got = rec.parse_records(df).collect()
    for (line, want), row in zip(GRAMMAR, got):
        have = None if row.status == "malformed" else [row[f] for f in ("host", "date", "method", "path", "ua", "other")]
        assert have == want, line[:80]


def test_parse_logs_drops_only_unparsed_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in GRAMMAR] * 2, "value string")
    assert rec.parse_logs(df).count() == 2 * sum(1 for _, w in GRAMMAR if w is not None)


def test_filters_on_fields_do_not_check_the_line_again(spark):
    parsed = rec.parse_logs(spark.range(1).selectExpr("cast(id as string) as value"))
    plan = parsed.filter(~clock.is_calendar_time(F.col("date"))).select("date")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == plan.count("instr(") == 1


def test_viewer_page_query_status(spark):
    rows = [(PLAIN.format(p.format(K=K)),) for p, *_ in PATHS]
    got = rec.parse_records(spark.createDataFrame(rows, "value string")).collect()
    for (path, vid, viewer, page, query, status), row in zip(PATHS, got):
        assert row.viewer_id == vid.format(K=K), path
        assert row.viewer == viewer, path
        assert row.page == page.format(K=K), path
        assert row.query == query.format(K=K), path
        assert row.status == status, path


def test_single_purpose_operators_compose_to_the_fused_form(spark):
    rows = [(PLAIN.format(p.format(K=K)),) for p, *_ in PATHS]
    df = spark.createDataFrame(rows, "value string")
    parts = rec.with_access_time(rec.with_page_query(rec.with_viewer(rec.parse_logs(df))))
    cols = ["host", "date", "method", "path", "ua", "other", "viewer_id", "viewer", "page", "query", "ts"]
    fused = rec.parse_records(df).filter("status <> 'malformed'").select(*cols)
    assert sorted(parts.select(*cols).collect()) == sorted(fused.collect())


def test_rolled_dates(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DATES], "date string")
    got = df.select(
        clock.access_time_of(F.col("date")).alias("ts"),
        clock.access_seconds_of(F.col("date")).alias("s"),
        clock.is_calendar_time(F.col("date")).alias("real"),
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for (date, want, real), row in zip(DATES, got):
        assert row.ts == want, date
        assert row.s == int((want - epoch).total_seconds()), date
        assert row.real == real, date


def test_classify_never_fails_and_counts_add_up(spark):
    lines = [line for line, _ in GRAMMAR] + [PLAIN.format(p.format(K=K)) for p, *_ in PATHS] + [None]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = rec.classify_lines(df)
    assert out.count() == len(lines)
    assert out.filter(F.col("status").isNull()).count() == 0


@pytest.mark.parametrize("col", ["value", "line"])
def test_parse_records_keeps_columns(spark, col):
    df = spark.createDataFrame([("f", 3, PLAIN.format("/a?" + K + "=5"))], f"source_file string, byte_offset long, {col} string")
    row = rec.parse_records(df, col, keep=["source_file", "byte_offset"]).first()
    assert (row.source_file, row.byte_offset, row.viewer, row.status) == ("f", 3, 5, "ok")


def test_grammar_against_a_backtracking_reference_on_random_lines(spark):
    import random
    import re

    ch = "[^\\n\\r\\x85\\u2028\\u2029]"
    reference = re.compile(
        r"(w[0-9]{3,4}) ([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) "
        + ch + r'+? "(' + ch + r"+?) (" + ch + r'+?)" ' + ch + r'+? "' + ch + r'+?" "('
        + ch + r'+?)"(' + ch + r"*)(?:\r\n|[\n\r\x85\u2028\u2029])?\Z"
    )
    # Made-up fragments that stress every delimiter of the grammar.
    pieces = ['"', " ", '" ', ' "', '" "', "x", "?", "=", "7", "\r", "\n", "\r\n", "\x85",
              "\u2028", "GET", "/a", K + "=", "\\", "-", "é"]
    rnd = random.Random(20120801)

    plain = [p for p in pieces if p not in ("\r", "\n", "\r\n", "\x85", "\u2028")]

    def part(low: int) -> str:
        pool = pieces if rnd.random() < 0.1 else plain
        return "".join(rnd.choice(pool) for _ in range(rnd.randint(low, 3)))

    lines = []
    for _ in range(4000):
        head = rnd.choice(["w001 2012-08-01 10:00:00 ", "w1234 2012-13-45 25:61:61 ", "w01 2012-08-01 10:00:00 "])
        lines.append(
            head + part(1) + ' "' + part(1) + " " + part(1) + '" ' + part(1) + ' "' + part(1)
            + '" "' + part(0) + '"' + part(0)
        )
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    got = {r.i: r for r in rec.parse_records(df, keep=["i"]).collect()}
    parsed = 0
    for i, line in enumerate(lines):
        m = reference.match(line)
        row = got[i]
        if m is None:
            assert row.status == "malformed", repr(line)
        else:
            parsed += 1
            assert [row.host, row.date, row.method, row.path, row.ua, row.other] == list(m.groups()), repr(line)
    assert parsed > 500


def _split_two(path: str) -> tuple[str, str]:
    """Brute-force split: at most two non-empty pieces, '?' runs as separators, rest kept whole."""
    i, n = 0, len(path)
    while i < n and path[i] == "?":
        i += 1
    if i == n:
        return "", ""
    j = path.find("?", i)
    if j < 0:
        return path[i:], ""
    k = j
    while k < n and path[k] == "?":
        k += 1
    return path[i:j], path[k:]


def test_page_query_split_against_brute_force(spark):
    import random

    from viewtrail.functions import logline

    rnd = random.Random(7)
    paths = ["".join(rnd.choice("??/a b=" + "x") for _ in range(rnd.randint(0, 10))) for _ in range(3000)]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = df.select(
        "path", logline.page_of(F.col("path")).alias("page"), logline.query_of(F.col("path")).alias("query")
    ).collect()
    for row in got:
        assert (row.page, row.query) == _split_two(row.path), repr(row.path)


def test_rolled_time_against_calendar_arithmetic(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for _ in range(2000):
        y, mo, d, h, mi, s = (rnd.randint(1950, 2050), *[rnd.randint(0, 99) for _ in range(5)])
        rows.append((f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}", y, mo, d, h, mi, s))
    df = spark.createDataFrame([(r[0],) for r in rows], "date string")
    got = df.select(
        clock.access_time_of(F.col("date")).alias("ts"), clock.access_seconds_of(F.col("date")).alias("sec")
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    for (date, y, mo, d, h, mi, s), row in zip(rows, got):
        months = mo - 1
        first = dt.datetime(y + months // 12, months % 12 + 1, 1)
        want = first + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)
        assert row.ts == want, date
        assert row.sec == int((want - epoch).total_seconds()), date
