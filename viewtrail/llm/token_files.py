"""Token ids in fixed-width packed files.

Documents are tokenized in ascending id order and stored in the fewest bits
that hold any id of the vocabulary. A file (little-endian throughout) is

* header: ``VTTOKEN1``, bits per id (uint32), ids per block (uint32);
* blocks of packed ids, lowest bit first, each starting on a byte;
* block offsets: uint64 byte position of every block, and of the end of the last;
* documents: int64 document ids (the smallest int64 stands for null), then
  uint64 ends, the count of ids up to the end of each document;
* footer: number of blocks, documents and ids (uint64 each), ``VTTOKEN1``.

Equal widths let numpy unpack a block at once, and the offsets let a reader
fetch any span of ids by reading only its blocks.
"""

from __future__ import annotations

import json
import os
import string
import struct
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtrail.llm.common import cuts_at_or_below, order_slices

MAGIC = b"VTTOKEN1"
HEADER, HEADER_SIZE = "<8sII", 16
FOOTER, FOOTER_SIZE = "<QQQ8s", 32
NULL_ID = -(2**63)
BLOCK_IDS = 65_536
MANIFEST = "manifest"
#: Words, and pieces of words, whose ids a task remembers at most.
KNOWN_WORDS, KNOWN_PIECES = 400_000, 100_000
LONGEST_KNOWN = 64


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first, padded to whole bytes."""
    raw = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    raw = np.frombuffer(data, np.uint8)
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, : bits // 8] = raw[: count * bits // 8].reshape(count, bits // 8)
    else:
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        out = np.packbits(wide, axis=1, bitorder="little")
    return out.reshape(-1).view("<u4")


class Known(dict):
    """Results of ``make`` by text, made when first asked for.

    It holds ``size`` at most. When half of them are new, the others, not asked
    for since, are forgotten. Long texts, such as the lines of a script without
    spaces, are not kept.
    """

    def __init__(self, make: Callable[[str], bytes], size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, text: str) -> bytes:
        made = self.older.pop(text, None)
        if made is None:
            made = self.make(text)
        if len(text) <= LONGEST_KNOWN:
            if len(self) >= self.size // 2:
                self.older = self.copy()
                self.clear()
            self[text] = made
        return made


class Spelling(dict):
    """How a byte-level vocabulary writes each character, for ``str.translate``."""

    def __init__(self, cut: Callable[[str], list]):
        self.cut = cut

    def __missing__(self, code: int) -> str:
        self[code] = self.cut(chr(code))[0][0]
        return self[code]


class Encoder:
    """Ids of whole texts, as the tokenizer itself gives them, as uint32 bytes.

    Byte-level tokenizers cut a text before every single space that precedes
    a word, so the ids of a text are those of its words in turn, and each
    distinct word needs encoding once. The tokenizer's own parts do that: one
    cuts a word into pieces, the other gives a piece its ids. Texts with
    any other white space next to a space are encoded whole, and so are those
    with an added token, such as the end of a text, written out; so are all
    texts if the tokenizer is of another kind.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        kind = json.loads(definition)
        added = [t["content"] for t in kind.get("added_tokens") or ()]
        self.uncut = [*added, "  ", " \n", "\n "]  # most texts to encode whole are told by these, before any word is
        cut = kind["pre_tokenizer"] or {}
        self.by_word = not kind["normalizer"] and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut["add_prefix_space"]
        if self.by_word:
            self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = Spelling(self.cut)
            self.space = self.spelling[ord(" ")]
            self.known = Known(self._word, KNOWN_WORDS)
            self.pieces = Known(self._ids, KNOWN_PIECES)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _cut(self, text: str) -> bytes:
        return b"".join([self.pieces[piece] for piece, _ in self.cut(text)])

    def _ids(self, piece: str) -> bytes:
        """Ids of a piece as the vocabulary writes it."""
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and ``word``, which has no space; KeyError if white space meets that space or the next.

        It is plain where to cut letters from punctuation at their end, and from the line before.
        """
        if word.isalpha():
            return self._ids(self.space + (word if word.isascii() else word.translate(self.spelling)))
        if not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)
        ids = []
        for line in word.split("\n"):
            letters = line.rstrip(string.punctuation)
            if not letters.isalpha():
                return self._cut(" " + word)
            if ids:
                ids += self.pieces[self.spelling[ord("\n")]], self.pieces[letters.translate(self.spelling)]
            else:
                ids.append(self.known[letters])
            if letters != line:
                ids.append(self.pieces[line[len(letters) :]])
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        if not self.by_word or text[-1:].isspace() or any(part in text for part in self.uncut):
            return self._whole(text)
        first, *words = text.split(" ")
        if words and first[-1:].isspace():
            return self._whole(text)
        try:
            return self._cut(first) + b"".join(map(self.known.__getitem__, words))
        except KeyError:
            return self._whole(text)


class _Writer:
    """One token file, written block by block under a passing name until it is complete."""

    def __init__(self, folder: str, name: str, bits: int):
        self.fs, root = fs.FileSystem.from_uri(folder)
        self.path, self.passing = f"{root}/{name}", f"{root}/.{name}-{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.passing)
        self.bits, self.waiting, self.n_waiting, self.total = bits, [], 0, 0
        self.offsets, self.doc_ids, self.ends = [HEADER_SIZE], [], []
        self.out.write(struct.pack(HEADER, MAGIC, bits, BLOCK_IDS))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        self.ends.append(self.total)
        if self.n_waiting >= 16 * BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        at = 0
        while len(ids) - at >= max(least, 1):
            block = pack(ids[at : at + BLOCK_IDS], self.bits)
            self.out.write(block)
            self.offsets.append(self.offsets[-1] + len(block))
            at += BLOCK_IDS
        self.waiting = [ids[at:]]
        self.n_waiting = len(self.waiting[0])

    def close(self) -> None:
        self._flush(1)
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(np.array(self.doc_ids, "<i8").tobytes())
        self.out.write(np.array(self.ends, "<u8").tobytes())
        self.out.write(struct.pack(FOOTER, len(self.offsets) - 1, len(self.ends), self.total, MAGIC))
        self.out.close()
        self.fs.move(self.passing, self.path)


class TokenFile:
    """Random access to one token file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        magic, self.bits, self.block_ids = struct.unpack(HEADER, self.file.read_at(HEADER_SIZE, 0))
        blocks, docs, self.total, end = struct.unpack(FOOTER, self.file.read_at(FOOTER_SIZE, size - FOOTER_SIZE))
        if magic != MAGIC or end != MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        at = size - FOOTER_SIZE - 8 * (blocks + 1 + 2 * docs)
        table = self.file.read_at(size - FOOTER_SIZE - at, at)
        self.offsets = np.frombuffer(table, "<u8", blocks + 1)
        self.doc_ids = np.frombuffer(table, "<i8", docs, 8 * (blocks + 1))
        self.ends = np.frombuffer(table, "<u8", docs, 8 * (blocks + 1 + docs)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` of the file, reading only their blocks."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        parts = []
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        for k in range(first, last + 1):
            block = data[int(self.offsets[k] - self.offsets[first]) : int(self.offsets[k + 1] - self.offsets[first])]
            parts.append(unpack(block, self.bits, min(self.block_ids, self.total - k * self.block_ids)))
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]

    def document(self, index: int) -> np.ndarray:
        return self.ids(int(self.ends[index - 1]) if index else 0, int(self.ends[index]))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, docs_per_file: int = 20_000
) -> None:
    """Tokenize ``text`` of ``docs`` (doc_id, text) into packed files under ``path``.

    Documents lie in ascending doc_id order, null ids first, over files
    ``tokens-NNNNNNNN.bin`` in name order; rows that repeat a doc_id follow
    each other. ``end_id`` follows every document, and is all that a null or
    empty text has. A special token written out in a text becomes that token's
    id. Other columns of ``docs`` are not used. An empty table gives no file. A folder
    ``manifest`` (Parquet) lists the files with their counts; it appears last,
    so a folder without it is unfinished. A repeated attempt of a task writes
    the same file again in one move.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    from tokenizers import Tokenizer

    bits = max(1, (max(Tokenizer.from_str(definition.value).get_vocab_size() - 1, end_id)).bit_length())
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(definition.value), array("I", [end_id]).tobytes()
        writer, at = None, None

        def finished() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict(
                {"slice": pa.array([at], pa.int32()), "docs": [len(writer.ends)], "ids": [writer.total]}
            )

        for batch in batches:
            for part, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                if part.as_py() != at:
                    if writer:
                        yield finished()
                    at = part.as_py()
                    writer = _Writer(path, f"tokens-{at:08d}.bin", bits)
                writer.add(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4"))
        if writer:
            yield finished()

    cuts = order_slices(docs, "doc_id", docs_per_file)
    (
        docs.select(cuts_at_or_below(F.col("doc_id"), cuts).alias("slice"), F.col("doc_id").cast("bigint"), "text")
        .repartitionById(len(cuts) + 1, "slice")
        .sortWithinPartitions("slice", "doc_id", "text")
        .mapInArrow(write, "slice int, docs bigint, ids bigint")
        .write.parquet(f"{path}/{MANIFEST}")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it over all files;
    ``ids`` is binary, four little-endian bytes an id
    (``numpy.frombuffer(ids, "<u4")``).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(f"{path}/tokens-{part:08d}.bin")
                starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                at = 0
                while at < len(starts):  # documents of about a million ids at a time, one at least
                    to = max(at + 1, int(np.searchsorted(file.ends, starts[at] + 1_000_000, "right")))
                    ids = file.ids(int(starts[at]), int(file.ends[to - 1]))
                    cut = np.append(starts[at:to], file.ends[to - 1]) - starts[at]
                    data = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), to - at, [None, pa.py_buffer((4 * cut).astype("<i8")), pa.py_buffer(ids)]
                    )
                    doc_ids = file.doc_ids[at:to]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(base + starts[at:to]), pa.array(np.diff(cut)), data.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    files = spark.read.parquet(f"{path}/{MANIFEST}")
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (
        files.select("slice", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
        .repartition(max(1, files.count()), "slice")
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )
