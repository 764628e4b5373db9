"""Document fingerprints: a Merkle tree over sections, paragraphs and pieces.

A paragraph is a line. A section ends at an empty line, or after a paragraph
whose own hash says so (one in eight), so that a change moves no boundary
but its own. Paragraphs are cut in the same way into pieces of 32 code
points on average. Every node hashes its children, so equal roots mean equal
texts, and descending only where hashes differ finds what was edited.

As text, a fingerprint is ``root|section.paragraph:pieces.paragraph:pieces|section...``,
32 hex digits for the root, 8 for a section or paragraph and 6 for each piece.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm.common import cuts_at_or_below, order_slices
from viewtrail.llm.words import mixed

PIECE_BITS = 5
SECTION_PARAGRAPHS = 8
NODE, PIECE = 8, 6


def fingerprint(text: str) -> str:
    raw = text.encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, "<u4").astype(np.uint64)
    last = np.zeros(len(codes), np.uint64)  # the last four code points decide where a piece ends
    for k in range(4):
        last[k:] += codes[: len(codes) - k] << np.uint64(16 * k)
    ends = (mixed(last) >> np.uint64(64 - PIECE_BITS)) == 0
    line = codes == 10
    ends |= line
    ends[-1:] = True
    at, sections, paragraphs, pieces = 0, [], [], []

    def node(parts: list[bytes]) -> bytes:
        return blake2b(b"".join(parts), digest_size=16).digest()

    section: list[tuple[bytes, str]] = []

    def close_section() -> None:
        if section:
            digest = node([d for d, _ in section])
            sections.append((digest, ".".join([digest.hex()[:NODE], *(t for _, t in section)])))
            section.clear()

    for end in (np.flatnonzero(ends) + 1).tolist():
        pieces.append(blake2b(raw[4 * at : 4 * end], digest_size=16).digest())
        at_line = line[end - 1]
        if at_line or end == len(codes):
            digest = node(pieces)
            section.append((digest, f"{digest.hex()[:NODE]}:{''.join(p.hex()[:PIECE] for p in pieces)}"))
            if digest[0] % SECTION_PARAGRAPHS == 0 or (at_line and end < len(codes) and line[end]):
                close_section()
            pieces = []
        at = end
    close_section()
    return "|".join([node([d for d, _ in sections]).hex(), *(t for _, t in sections)])


def _pieces(paragraphs: list[str]) -> Counter:
    return Counter(p[i : i + PIECE] for p in paragraphs for i in range(NODE + 1, len(p), PIECE))


def _apart(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """What each list has beyond the other; repeats count."""
    x, y = Counter(a), Counter(b)
    return list((x - y).elements()), list((y - x).elements())


def likeness(a: str, b: str) -> float:
    """The share of pieces two fingerprints have in common (0 to 1), found by descending where they differ."""
    if a[:32] == b[:32]:
        return 1.0
    count = sum((len(p) - NODE - 1) // PIECE for f in (a, b) for s in f.split("|")[1:] for p in s.split(".")[1:])
    rest = _apart(a.split("|")[1:], b.split("|")[1:])
    rest = _apart(*([p for s in side for p in s.split(".")[1:]] for side in rest))
    x, y = map(_pieces, rest)
    return 1 - ((x - y).total() + (y - x).total()) / count if count else 0.0


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` lacks."""
    if old[:32] == new[:32]:
        return []
    known = Counter(p for s in old.split("|")[1:] for p in s.split(".")[1:])
    edited = []
    for i, p in enumerate(p for s in new.split("|")[1:] for p in s.split(".")[1:]):
        if known[p]:
            known[p] -= 1
        else:
            edited.append(i)
    return edited


COMPARED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    names = [c.split()[0] for c in COMPARED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    rows, waiting = [], None  # waiting: slice, doc_id, text and fingerprint of the row whose successor comes next
    for batch in batches:
        for part, guest, doc_id, text in zip(*(batch.column(i) for i in range(4))):
            part, guest, doc_id, text = part.as_py(), guest.as_py(), doc_id.as_py(), text.as_py()
            if guest and (waiting is None or waiting[0] != part):
                continue  # a further copy of the next slice's first document
            own = fingerprint(text)
            if waiting and waiting[0] == part:
                _, before_id, before, print_before = waiting
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                print_edited = fingerprint(edited)
                rows.append((
                    before_id, len(before), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), print_before, print_edited,
                    likeness(print_before, print_edited), likeness(print_before, own),
                ))
            waiting = None if guest else (part, doc_id, text, own)
            if len(rows) == 500:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def compare_with_next(docs: DataFrame, *, slice_rows: int = 5_000) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), each compared with an edit of itself and the next document.

    In ascending doc_id order (null first; equal ids by text), the last half
    of each text is replaced by as much of the start of the next one; the
    first follows the last. Null counts as the empty text. Documents are
    dealt into slices of consecutive ids, and a slice gets the first document
    of the next one as a guest, so no order of all rows is ever needed in one
    place.
    """
    keyed = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = order_slices(keyed, "doc_id", slice_rows)
    part = cuts_at_or_below(F.col("doc_id"), cuts)
    # One row for each slice: its first id, and the slice before it in the circle.
    firsts = sorted(
        (r["slice"], r["first"]["doc_id"])
        for r in keyed.groupBy(part.alias("slice")).agg(F.min(F.struct("doc_id")).alias("first")).collect()
    )
    before = docs.sparkSession.createDataFrame(
        [(s, first, firsts[i - 1][0]) for i, (s, first) in enumerate(firsts)], "slice int, first bigint, before int"
    )
    own = F.struct(F.col("slice"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("slice"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array(own, guest)).otherwise(F.array(own))
    return (
        keyed.withColumn("slice", part)
        .join(F.broadcast(before), "slice")
        .select(F.explode(places).alias("place"), "doc_id", "text")
        .select("place.slice", "place.guest", "doc_id", "text")
        .repartitionById(len(cuts) + 1, "slice")
        .sortWithinPartitions("slice", "guest", "doc_id", "text")
        .mapInArrow(_compare, COMPARED)
    )
