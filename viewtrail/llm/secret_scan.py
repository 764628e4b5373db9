"""Secret scans with a ledger of what was scanned before.

Every version of every file is addressed by its content. The ledger holds,
for each distinct content (blob), which versions of which rules have scanned
it and what they found. A run scans only blobs, and only with rules, that
the ledger lacks; findings are joined back to every path with that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import text_chunks
from viewtrail.sinks.documents import filesystem_path

#: Rules in the order in which findings at the same place are listed: kind,
#: version, pattern, the group whose length counts, and the least length.
#: Raise a rule's version whenever it changes, and old blobs are scanned with it anew.
RULES = [
    ("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", 1, r"[0-9a-f]{16,}", 0, 16),
    ("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    ("github", 1, r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("jwt", 1, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
]
#: Words, in lower case, without which a rule cannot match; most texts have none of them.
NEEDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "pem": ("private key-----",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "jwt": ("eyj",),
}
ANY_CASE = {"assign"}
FINDING = "struct<start: bigint, rule: int, end: bigint, kind: string>"
LEDGER = f"blob binary, rules array<string>, findings array<{FINDING}>"


def rule_names() -> list[str]:
    return [f"{kind}@{version}" for kind, version, *_ in RULES]


def find_secrets(text: str, rules: set[str]) -> list[dict]:
    """Spans (code points, end exclusive) that the named rules find, leftmost and without overlap for each rule."""
    lower, found = text.lower(), []
    for order, (kind, version, pattern, group, least) in enumerate(RULES):
        if f"{kind}@{version}" not in rules or (kind in NEEDS and not any(word in lower for word in NEEDS[kind])):
            continue
        for match in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if kind in ANY_CASE else 0)):
            if len(match[group]) >= least:
                found.append({"start": match.start(), "rule": order, "end": match.end(), "kind": kind})
    return sorted(found, key=lambda f: (f["start"], f["rule"]))



def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finding = pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("end", pa.int64()), ("kind", pa.string())])
    for batch in batches:
        rules = batch.column(2)
        for first, texts in text_chunks(batch.column(1)):
            found = [find_secrets(text, set(rules[first + i].as_py())) for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), rules.slice(first, len(texts)), pa.array(found, pa.list_(finding))],
                ["blob", "rules", "findings"],
            )


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Secrets in every row of ``versions`` (text and any columns that name the version).

    Gives all columns but ``text``, with ``blob`` (SHA-256 of the UTF-8 text)
    and ``findings`` (start, rule, end, kind), sorted by start and then by
    rule; they replace columns of those names. Null counts as the empty text.
    ``ledger`` is a folder that every executor reaches; what this run scans is
    added to it in one commit, so a run that is stopped adds nothing.
    """
    spark = versions.sparkSession
    rules = rule_names()
    blobs = versions.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob", F.unhex(F.sha2("text", 256)))
    path, system = filesystem_path(spark, ledger)
    read_ledger = lambda: spark.read.schema(LEDGER).parquet(ledger)  # a stopped run may have left a folder without files
    every = F.array(*map(F.lit, rules))
    if system.exists(path):
        seen = read_ledger().groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        wanted = (
            blobs.select("blob").distinct().join(seen, "blob", "left")
            .select("blob", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
            .filter(F.size("rules") > 0)
        )
        unseen = blobs.select("blob", "text").join(wanted, "blob")
    else:
        unseen = blobs.select("blob", "text", every.alias("rules"))
    (
        unseen.dropDuplicates(["blob"]).select("blob", "text", "rules")
        .mapInArrow(_scan, LEDGER)
        .write.mode("append").parquet(ledger)
    )
    current = F.filter("findings", lambda f: F.array_contains("rules", F.get(every, f["rule"])))
    found = (
        read_ledger()
        .select("blob", current.alias("findings"))
        .filter(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    )
    return (
        blobs.drop("text", "findings").join(found, "blob", "left")
        .withColumn("findings", F.coalesce("findings", F.array().cast(f"array<{FINDING}>")))
    )


def spans(findings: Column) -> Column:
    """Findings as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
